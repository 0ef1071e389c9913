WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, min(customer_id) OVER (PARTITION BY translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )) AS other
    FROM customers
    WHERE customer_id IS NOT NULL AND contains(email, '@')
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM kept_customers
    UNION
    SELECT reach.customer_id, step.other
    FROM reach
    JOIN (SELECT * FROM links UNION SELECT other, customer_id FROM links) step
        ON step.customer_id = reach.reached
)
SELECT customer_id, min(reached) AS cluster_id,
    count(*) OVER (PARTITION BY min(reached)) AS cluster_size
FROM reach
GROUP BY customer_id

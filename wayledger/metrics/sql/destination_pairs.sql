WITH visits AS (
    SELECT customer_id, destination_city AS city, count(*) AS n
    FROM build_booking_analytics
    GROUP BY customer_id, destination_city
)
SELECT a.city AS city_a, b.city AS city_b,
    count(*) AS customers, sum(a.n * b.n)::BIGINT AS booking_pairs
FROM visits a
JOIN visits b ON a.customer_id = b.customer_id AND a.city < b.city
GROUP BY a.city, b.city

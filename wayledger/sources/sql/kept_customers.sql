-- The least row of each id. DuckDB sorts nulls last.
SELECT *
FROM customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_name, email, country, created_at
) = 1

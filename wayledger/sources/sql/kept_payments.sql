-- The least row of each id. DuckDB sorts nulls last.
SELECT *
FROM payments
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY booking_id, payment_method, amount, payment_status
) = 1

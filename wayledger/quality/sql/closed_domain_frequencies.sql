SELECT field, value, count(*) AS frequency,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY field) AS share_pct,
    bool_and(allowed IS TRUE) AS allowed
FROM (
    SELECT 'status' AS field, status AS value,
        status IN ('confirmed', 'cancelled', 'pending') AS allowed
    FROM kept_bookings
    UNION ALL
    SELECT 'product_type', product_type, product_type IN ('flight', 'hotel', 'package')
    FROM kept_bookings
    UNION ALL
    SELECT 'payment_status', payment_status,
        payment_status IN ('approved', 'rejected', 'pending', 'refunded')
    FROM kept_payments
    UNION ALL
    SELECT 'payment_method', payment_method,
        payment_method IN ('credit_card', 'debit_card', 'wallet', 'bank_transfer', 'cash')
    FROM kept_payments
)
GROUP BY field, value

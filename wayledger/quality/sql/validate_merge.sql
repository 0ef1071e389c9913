WITH tagged AS (
    SELECT *, false AS is_added FROM build_booking_analytics
    UNION ALL
    SELECT *, true FROM merge_incoming_records
), valued AS (
    SELECT measure, is_added,
        CASE
            WHEN measure IN ('bookings', 'distinct_ids') THEN 1
            WHEN measure = 'incoming_ids' THEN (incoming.booking_id IS NOT NULL)::INT
            WHEN measure = 'total_amount' THEN total_amount
            WHEN measure = 'confirmed_revenue' THEN confirmed_revenue
            WHEN measure = 'approved_paid_amount' THEN approved_paid_amount
            WHEN measure = 'payment_gap' THEN payment_gap
            WHEN measure = 'no_payment' THEN (last_payment_method IS NULL)::INT
            ELSE (status = measure)::INT
        END AS value
    FROM unnest([
        'bookings', 'distinct_ids', 'incoming_ids', 'total_amount', 'confirmed_revenue',
        'approved_paid_amount', 'payment_gap', 'confirmed', 'cancelled', 'pending', 'no_payment'
    ]) measures(measure)
    LEFT JOIN tagged ON true
    LEFT JOIN (SELECT DISTINCT booking_id FROM incoming_records) incoming
        ON incoming.booking_id = tagged.booking_id
)
SELECT measure,
    coalesce(round(sum(value) FILTER (WHERE NOT is_added), 2), 0) AS before_value,
    coalesce(round(sum(value) FILTER (WHERE is_added), 2), 0) AS added_value,
    before_value + added_value AS after_value,
    true AS ok
FROM valued
GROUP BY measure

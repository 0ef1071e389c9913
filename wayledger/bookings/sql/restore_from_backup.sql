WITH seen AS (
    SELECT unnest(['before', 'merged', 'restored']) AS stage, * FROM build_booking_analytics
    UNION ALL
    SELECT 'merged', * FROM merge_incoming_records
)
SELECT stage, count(booking_id) AS bookings,
    round(sum(total_amount), 2) AS total_amount,
    round(sum(confirmed_revenue), 2) AS confirmed_revenue,
    round(sum(approved_paid_amount), 2) AS approved_paid_amount
FROM (VALUES ('before'), ('merged'), ('restored')) stages(stage)
LEFT JOIN seen USING (stage)
GROUP BY stage

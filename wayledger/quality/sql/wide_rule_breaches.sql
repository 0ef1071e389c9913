SELECT origin, bookings,
    unnest(['calendar', 'flags', 'revenue', 'gap', 'coverage',
        'providers_fit_product', 'paid_within_total', 'paid_has_method']) AS rule,
    unnest([0, 0, 0, 0, 0, misfits, outside, unnamed]) AS breaches,
    unnest([true, true, true, true, true, false, false, false]) AS derived
FROM (
    SELECT t.origin, count(*) AS bookings, count(v.booking_id) AS misfits,
        count(*) FILTER (
            WHERE total_amount > 0 AND approved_paid_amount NOT BETWEEN 0 AND total_amount
        ) AS outside,
        count(*) FILTER (WHERE approved_paid_amount <> 0 AND last_payment_method IS NULL) AS unnamed
    FROM (
        SELECT *, 'base' AS origin FROM build_booking_analytics
        UNION ALL
        SELECT *, 'document' FROM merge_incoming_records
    ) t LEFT JOIN provider_product_violations v USING (booking_id)
    GROUP BY t.origin
)

SELECT stage, run_id, line_no, booking_id,
    CASE WHEN NOT found THEN 'missing' WHEN differing = [] THEN 'equal' ELSE 'different' END
        AS verdict,
    CASE WHEN found THEN differing END AS differing_columns
FROM (
    SELECT e.stage, e.run_id, e.line_no, e.booking_id, a.booking_id IS NOT NULL AS found,
        [name FOR name IN [
            if(e.booking_date IS DISTINCT FROM a.booking_date, 'booking_date', NULL),
            if(e.booking_year IS DISTINCT FROM a.booking_year, 'booking_year', NULL),
            if(e.booking_month IS DISTINCT FROM a.booking_month, 'booking_month', NULL),
            if(e.destination_city IS DISTINCT FROM a.destination_city, 'destination_city', NULL),
            if(e.product_type IS DISTINCT FROM a.product_type, 'product_type', NULL),
            if(e.status IS DISTINCT FROM a.status, 'status', NULL),
            if(e.customer_id IS DISTINCT FROM a.customer_id, 'customer_id', NULL),
            if(e.customer_name IS DISTINCT FROM a.customer_name, 'customer_name', NULL),
            if(e.customer_country IS DISTINCT FROM a.customer_country, 'customer_country', NULL),
            if(e.airline IS DISTINCT FROM a.airline, 'airline', NULL),
            if(e.hotel_name IS DISTINCT FROM a.hotel_name, 'hotel_name', NULL),
            if(e.total_amount IS DISTINCT FROM a.total_amount
                AND (abs(e.total_amount - a.total_amount) <= 0.005) IS NOT TRUE,
                'total_amount', NULL),
            if(e.confirmed_revenue IS DISTINCT FROM a.confirmed_revenue
                AND (abs(e.confirmed_revenue - a.confirmed_revenue) <= 0.005) IS NOT TRUE,
                'confirmed_revenue', NULL),
            if(e.approved_paid_amount IS DISTINCT FROM a.approved_paid_amount
                AND (abs(e.approved_paid_amount - a.approved_paid_amount) <= 0.005) IS NOT TRUE,
                'approved_paid_amount', NULL),
            if(e.payment_gap IS DISTINCT FROM a.payment_gap
                AND (abs(e.payment_gap - a.payment_gap) <= 0.005) IS NOT TRUE,
                'payment_gap', NULL),
            if(e.payment_coverage_pct IS DISTINCT FROM a.payment_coverage_pct
                AND (abs(e.payment_coverage_pct - a.payment_coverage_pct) <= 0.005) IS NOT TRUE,
                'payment_coverage_pct', NULL),
            if(e.is_confirmed IS DISTINCT FROM a.is_confirmed, 'is_confirmed', NULL),
            if(e.is_cancelled IS DISTINCT FROM a.is_cancelled, 'is_cancelled', NULL),
            if(e.last_payment_method IS DISTINCT FROM a.last_payment_method,
                'last_payment_method', NULL)
        ] IF name IS NOT NULL] AS differing
    FROM (SELECT *, unnest(['loaded', 'merged']) AS stage FROM stated_rows) e
    LEFT JOIN staged_bookings a ON a.stage = e.stage AND a.booking_id = e.booking_id
)

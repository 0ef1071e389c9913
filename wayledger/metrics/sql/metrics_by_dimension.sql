SELECT dimension,
    CASE dimension
        WHEN 'destination_city' THEN destination_city
        WHEN 'product_type' THEN product_type
        WHEN 'customer_country' THEN customer_country
        WHEN 'airline' THEN airline
        WHEN 'booking_year' THEN booking_year::VARCHAR
        ELSE booking_month::VARCHAR
    END AS value,
    count(*) AS bookings,
    count(DISTINCT customer_id) AS customers,
    round(sum(confirmed_revenue), 2) AS confirmed_revenue,
    100 * avg(is_cancelled::INT) AS cancellation_rate_pct,
    avg(payment_coverage_pct) AS mean_coverage_pct,
    100 * sum(approved_paid_amount) / nullif(round(sum(total_amount), 2), 0)
        AS global_coverage_pct,
    avg(total_amount) FILTER (WHERE is_confirmed) AS average_ticket,
    round(sum(payment_gap) FILTER (WHERE is_confirmed), 2) AS receivable
FROM build_booking_analytics, unnest([
    'destination_city', 'product_type', 'customer_country', 'airline',
    'booking_year', 'booking_month'
]) dimensions(dimension)
GROUP BY 1, 2

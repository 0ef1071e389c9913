SELECT count(*) AS bookings,
    count(*) FILTER (WHERE is_cancelled) AS cancelled,
    100 * avg(is_cancelled::INT) AS cancellation_rate_pct,
    count(DISTINCT customer_id) AS customers,
    round(sum(total_amount), 2) AS contracted,
    round(sum(approved_paid_amount), 2) AS collected,
    100 * sum(approved_paid_amount) / nullif(round(sum(total_amount), 2), 0)
        AS global_coverage_pct,
    avg(payment_coverage_pct) AS mean_coverage_pct,
    round(sum(confirmed_revenue), 2) AS confirmed_revenue,
    avg(total_amount) FILTER (WHERE is_confirmed) AS average_ticket,
    round(sum(payment_gap) FILTER (WHERE is_confirmed), 2) AS receivable
FROM build_booking_analytics

SELECT status, count(*) AS bookings, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
    round(sum(total_amount), 2) AS contracted,
    round(sum(approved_paid_amount), 2) AS collected,
    avg(payment_coverage_pct) AS mean_coverage_pct
FROM build_booking_analytics
GROUP BY status

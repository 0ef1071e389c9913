SELECT last_payment_method, replace(last_payment_method, '_', ' ') AS label, count(*) AS bookings,
    100 * count(*) / sum(count(*)) OVER () AS share_pct,
    round(sum(approved_paid_amount), 2) AS collected
FROM build_booking_analytics
GROUP BY last_payment_method

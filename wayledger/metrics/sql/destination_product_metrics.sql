SELECT destination_city, product_type, count(*) AS bookings,
    round(sum(confirmed_revenue), 2) AS confirmed_revenue,
    100 * avg(is_cancelled::INT) AS cancellation_rate_pct,
    avg(total_amount) FILTER (WHERE is_confirmed) AS average_ticket
FROM build_booking_analytics
GROUP BY destination_city, product_type

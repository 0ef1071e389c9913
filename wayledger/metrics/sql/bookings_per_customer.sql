SELECT customer_id, customer_name, customer_country, count(*) AS bookings,
    count(*) FILTER (WHERE is_cancelled) AS cancelled,
    count(DISTINCT destination_city) AS destinations,
    round(sum(confirmed_revenue), 2) AS confirmed_revenue,
    min(booking_date) AS first_date, max(booking_date) AS last_date
FROM build_booking_analytics
WHERE customer_id IS NOT NULL
GROUP BY customer_id, customer_name, customer_country

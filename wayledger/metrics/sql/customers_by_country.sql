SELECT customer_country, count(DISTINCT customer_id) AS customers, count(*) AS bookings,
    row_number() OVER (ORDER BY count(DISTINCT customer_id) DESC, customer_country)::INT AS rank
FROM build_booking_analytics
GROUP BY customer_country

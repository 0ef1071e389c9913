SELECT customer_country,
    row_number() OVER (
        PARTITION BY customer_country ORDER BY round(sum(total_amount), 2) DESC, destination_city
    )::INT AS rank,
    destination_city, round(sum(total_amount), 2) AS confirmed_revenue, count(*) AS bookings
FROM build_booking_analytics
WHERE is_confirmed AND total_amount IS NOT NULL
    AND destination_city IS NOT NULL AND customer_country IS NOT NULL
GROUP BY customer_country, destination_city
QUALIFY rank <= 3

SELECT ['destination_year', 'destination', 'year', 'all'][
        grouping(destination_city, booking_year) + 1
    ] AS level,
    destination_city, booking_year, count(*) AS bookings, count(DISTINCT customer_id) AS customers
FROM build_booking_analytics
WHERE customer_id IS NOT NULL
GROUP BY CUBE (destination_city, booking_year)
HAVING count(*) > 0

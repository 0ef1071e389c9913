SELECT row_number() OVER (ORDER BY confirmed_revenue DESC, destination_city)::INT AS rank, *
FROM (
    SELECT destination_city, round(sum(confirmed_revenue), 2) AS confirmed_revenue,
        count(*) AS bookings
    FROM build_booking_analytics
    GROUP BY destination_city
)
QUALIFY rank <= 5

SELECT booking_year, booking_month, count(*) AS bookings,
    round(sum(total_amount), 2) AS contracted,
    round(sum(confirmed_revenue), 2) AS confirmed_revenue,
    min(booking_date) AS first_date, max(booking_date) AS last_date
FROM build_booking_analytics
GROUP BY booking_year, booking_month

SELECT *,
    100 * bookings / sum(bookings) OVER () AS booking_share_pct,
    100 * confirmed_revenue / nullif(sum(confirmed_revenue) OVER (), 0) AS revenue_share_pct
FROM (
    SELECT product_type, count(*) AS bookings, round(sum(confirmed_revenue), 2) AS confirmed_revenue
    FROM build_booking_analytics
    GROUP BY product_type
)

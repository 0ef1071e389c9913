SELECT dimension, count(DISTINCT value) AS group_count,
    coalesce(round(sum(confirmed_revenue) FILTER (WHERE value IS NOT NULL), 2), 0)
        AS grouped_revenue,
    count(booking_id) - count(value) AS excluded_bookings,
    coalesce(round(sum(confirmed_revenue) FILTER (WHERE value IS NULL), 2), 0) AS excluded_revenue,
    coalesce(round(sum(confirmed_revenue), 2), 0) AS total_revenue,
    true AS ok
FROM (
    SELECT dimension, booking_id, confirmed_revenue,
        json_extract_string(to_json(wide), dimension) AS value
    FROM unnest([
        'destination_city', 'product_type', 'customer_country', 'airline', 'hotel_name',
        'last_payment_method'
    ]) dimensions(dimension)
    LEFT JOIN build_booking_analytics wide ON true
)
GROUP BY dimension

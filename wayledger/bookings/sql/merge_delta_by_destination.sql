SELECT destination_city, count(old) AS bookings_before, count(*) - count(old) AS added,
    count(*) AS bookings_after, count(old) = 0 AS is_new
FROM (
    SELECT destination_city, 1 AS old FROM kept_bookings
    UNION ALL
    SELECT destination_city, NULL FROM added_records
)
GROUP BY destination_city

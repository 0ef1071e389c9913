SELECT field, value, count(*) - count(run_id) AS bookings, count(run_id) AS records
FROM (
    SELECT destination_city, customer_country, airline, hotel_name, NULL AS run_id
    FROM build_booking_analytics
    UNION ALL
    SELECT destination_city, customer_country, airline, hotel_name, run_id
    FROM (SELECT DISTINCT * FROM incoming_records)
) UNPIVOT (value FOR field IN (destination_city, customer_country, airline, hotel_name))
GROUP BY field, value

-- The least row of each id. DuckDB sorts nulls last.
SELECT *
FROM bookings
WHERE booking_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY booking_id
    ORDER BY customer_id, booking_date, destination_city, product_type, flight_id, hotel_id,
             status, total_amount
) = 1

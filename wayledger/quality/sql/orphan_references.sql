SELECT relation, missing_id, count(*) AS orphans
FROM (
    SELECT 'booking_customer' AS relation, customer_id AS missing_id
    FROM kept_bookings ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'booking_flight', flight_id
    FROM kept_bookings ANTI JOIN flights USING (flight_id) WHERE flight_id IS NOT NULL
    UNION ALL
    SELECT 'booking_hotel', hotel_id
    FROM kept_bookings ANTI JOIN hotels USING (hotel_id) WHERE hotel_id IS NOT NULL
    UNION ALL
    SELECT 'payment_booking', booking_id
    FROM kept_payments ANTI JOIN bookings USING (booking_id)
)
GROUP BY relation, missing_id

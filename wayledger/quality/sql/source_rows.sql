-- Every raw row of the five sources, as JSON.
SELECT 'customers' AS source, customer_id AS id, to_json(customers) AS content FROM customers
UNION ALL
SELECT 'flights' AS source, flight_id AS id, to_json(flights) AS content FROM flights
UNION ALL
SELECT 'hotels' AS source, hotel_id AS id, to_json(hotels) AS content FROM hotels
UNION ALL
SELECT 'bookings' AS source, booking_id AS id, to_json(bookings) AS content FROM bookings
UNION ALL
SELECT 'payments' AS source, payment_id AS id, to_json(payments) AS content FROM payments

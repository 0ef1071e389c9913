SELECT *
FROM first_records r
WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_id = r.booking_id)

SELECT run_id, line_no, 'airline' AS field, booking_id, airline AS value, product_type AS cause
FROM incoming_records
WHERE airline IS NOT NULL AND product_type NOT IN ('flight', 'package')
UNION
SELECT run_id, line_no, 'hotel_name', booking_id, hotel_name, product_type
FROM incoming_records
WHERE hotel_name IS NOT NULL AND product_type NOT IN ('hotel', 'package')
UNION
SELECT run_id, line_no, 'payment_method', booking_id, payment_method, payment_status
FROM incoming_records
WHERE payment_method IS NOT NULL AND payment_status <> 'approved'

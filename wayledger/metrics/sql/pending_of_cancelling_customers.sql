SELECT booking_id, customer_id, destination_city, total_amount
FROM build_booking_analytics
WHERE status = 'pending'
    AND customer_id IN (SELECT customer_id FROM build_booking_analytics WHERE is_cancelled)

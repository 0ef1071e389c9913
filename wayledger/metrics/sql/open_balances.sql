SELECT booking_id, booking_date, customer_id, customer_name,
    total_amount, approved_paid_amount, payment_gap
FROM build_booking_analytics
WHERE status = 'confirmed' AND total_amount > approved_paid_amount

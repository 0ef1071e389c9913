SELECT booking_id, customer_id, customer_name,
    total_amount, approved_paid_amount, last_payment_method
FROM build_booking_analytics
WHERE status = 'cancelled' AND approved_paid_amount > 0

SELECT booking_id, total_amount, approved_paid_amount, payment_coverage_pct,
    if(approved_paid_amount < 0, 'negative', 'overpaid') AS problem
FROM build_booking_analytics
WHERE total_amount > 0 AND (approved_paid_amount < 0 OR approved_paid_amount > total_amount)

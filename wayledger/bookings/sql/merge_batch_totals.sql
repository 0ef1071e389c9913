SELECT run_id, count(booking_id) AS added,
    coalesce(round(sum(a.total_amount), 2), 0) AS total_amount,
    round(sum(if(status = 'confirmed', a.total_amount, 0)), 2) AS confirmed_revenue,
    coalesce(round(sum(paid), 2), 0) AS approved_paid_amount,
    coalesce(round(sum(a.total_amount - paid), 2), 0) AS payment_gap
FROM (SELECT DISTINCT run_id FROM incoming_records)
LEFT JOIN added_records a USING (run_id)
GROUP BY run_id

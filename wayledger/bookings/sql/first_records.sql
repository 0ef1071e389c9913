SELECT *, CASE WHEN payment_status = 'approved' THEN payment_amount ELSE 0 END AS paid
FROM incoming_records
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed_at, run_id, line_no) = 1

SELECT booking_id,
    count(*) AS payments,
    count(*) FILTER (WHERE payment_status = 'approved') AS approved,
    count(*) FILTER (WHERE payment_status = 'rejected') AS rejected,
    count(*) FILTER (WHERE payment_status = 'pending') AS pending,
    count(*) FILTER (WHERE payment_status = 'refunded') AS refunded,
    coalesce(round(sum(amount) FILTER (WHERE payment_status = 'approved'), 2), 0)
        AS approved_paid_amount,
    max(payment_method) FILTER (WHERE payment_status = 'approved') AS last_payment_method
FROM kept_payments
WHERE booking_id IS NOT NULL
GROUP BY booking_id

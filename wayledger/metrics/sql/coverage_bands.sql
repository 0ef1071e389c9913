SELECT if(
        total_amount > 0,
        round(approved_paid_amount * 100)::BIGINT * 10 // round(total_amount * 100)::BIGINT * 10,
        0
    ) AS band_pct,
    count(*) AS bookings, round(sum(payment_gap), 2) AS receivable
FROM build_booking_analytics
WHERE is_confirmed
GROUP BY band_pct

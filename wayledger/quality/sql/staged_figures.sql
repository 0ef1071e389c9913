SELECT *
FROM (
    SELECT stage, COLUMNS(* EXCLUDE (stage))::DOUBLE
    FROM (
        SELECT stage, count(booking_id) AS bookings, 0 AS duplicate_ids, 0 AS bad_flags,
            round(sum(total_amount), 2) AS total_amount,
            round(sum(confirmed_revenue), 2) AS confirmed_revenue,
            round(sum(approved_paid_amount), 2) AS approved_paid_amount,
            round(avg(payment_coverage_pct), 2) AS mean_coverage_pct,
            count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
            count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
            count(*) FILTER (WHERE status = 'pending') AS pending,
            min(booking_date) - DATE '1970-01-01' AS first_date,
            max(booking_date) - DATE '1970-01-01' AS last_date,
            count(booking_id) - count(booking_date) AS null_dates,
            count(booking_id) - count(airline) AS no_airline,
            count(booking_id) - count(hotel_name) AS no_hotel,
            count(booking_id) - count(customer_name) AS no_customer,
            count(booking_id) - count(last_payment_method) AS no_payment,
            count(DISTINCT destination_city) AS destinations
        FROM (SELECT unnest(['loaded', 'merged']) AS stage) LEFT JOIN staged_bookings USING (stage)
        GROUP BY stage
    )
) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (stage))))

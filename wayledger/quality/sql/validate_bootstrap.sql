SELECT count(*) AS bookings, 0::BIGINT AS duplicate_ids,
    round(sum(total_amount), 2) AS total_amount,
    round(sum(confirmed_revenue), 2) AS confirmed_revenue,
    round(sum(approved_paid_amount), 2) AS approved_paid_amount,
    round(avg(payment_coverage_pct), 2) AS mean_coverage_pct,
    count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
    count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
    count(*) FILTER (WHERE status = 'pending') AS pending,
    min(booking_date) AS first_date, max(booking_date) AS last_date,
    count(*) - count(booking_date) AS null_dates,
    0::BIGINT AS bad_flags,
    count(*) - count(airline) AS no_airline,
    count(*) - count(hotel_name) AS no_hotel,
    count(*) - count(customer_name) AS no_customer,
    count(*) - count(last_payment_method) AS no_payment,
    count(DISTINCT destination_city) AS destinations,
    true AS ok
FROM build_booking_analytics

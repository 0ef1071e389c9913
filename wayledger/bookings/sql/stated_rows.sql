SELECT DISTINCT run_id, line_no, booking_id, day AS booking_date,
    year(day)::INT AS booking_year, month(day)::INT AS booking_month,
    destination_city, product_type, status, customer_id, customer_name, customer_country,
    if(product_type IN ('flight', 'package'), airline, NULL) AS airline,
    if(product_type IN ('hotel', 'package'), hotel_name, NULL) AS hotel_name,
    total_amount,
    if(status = 'confirmed', total_amount, 0) AS confirmed_revenue,
    paid AS approved_paid_amount,
    total_amount - paid AS payment_gap,
    if(total_amount > 0, paid / total_amount * 100, 0) AS payment_coverage_pct,
    status = 'confirmed' AS is_confirmed,
    status = 'cancelled' AS is_cancelled,
    if(payment_status = 'approved', payment_method, NULL) AS last_payment_method
FROM (
    SELECT *, try_cast(booking_date AS DATE) AS day,
        if(payment_status = 'approved', payment_amount, 0) AS paid
    FROM incoming_records
)

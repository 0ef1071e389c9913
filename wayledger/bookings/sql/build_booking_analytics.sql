WITH split AS (
    SELECT *, regexp_extract(
        trim(booking_date), '(?s)^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?$', ['y', 'm', 'd']
    ) AS part
    FROM kept_bookings
), dated AS (
    SELECT *, try_cast(
        part.y || '-' || coalesce(nullif(part.m, ''), '1')
            || '-' || coalesce(nullif(part.d, ''), '1') AS DATE
    ) AS day
    FROM split
)
SELECT b.booking_id, b.day AS booking_date,
    year(b.day)::INT AS booking_year, month(b.day)::INT AS booking_month,
    b.destination_city, b.product_type, b.status,
    c.customer_id, c.customer_name, c.country AS customer_country, f.airline, h.hotel_name,
    b.total_amount,
    CASE WHEN b.status = 'confirmed' THEN b.total_amount ELSE 0 END AS confirmed_revenue,
    coalesce(p.approved_paid_amount, 0) AS approved_paid_amount,
    b.total_amount - coalesce(p.approved_paid_amount, 0) AS payment_gap,
    CASE WHEN b.total_amount > 0
        THEN coalesce(p.approved_paid_amount, 0) / b.total_amount * 100 ELSE 0
    END AS payment_coverage_pct,
    b.status IS NOT DISTINCT FROM 'confirmed' AS is_confirmed,
    b.status IS NOT DISTINCT FROM 'cancelled' AS is_cancelled,
    p.last_payment_method
FROM dated b
LEFT JOIN kept_customers c ON c.customer_id = b.customer_id
LEFT JOIN kept_flights f ON f.flight_id = b.flight_id
LEFT JOIN kept_hotels h ON h.hotel_id = b.hotel_id
LEFT JOIN payments_per_booking p ON p.booking_id = b.booking_id

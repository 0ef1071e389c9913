-- The least row of each id. DuckDB sorts nulls last.
SELECT *
FROM hotels
WHERE hotel_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY hotel_id
    ORDER BY hotel_name, city, stars, price_per_night
) = 1

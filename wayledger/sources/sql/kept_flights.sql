-- The least row of each id. DuckDB sorts nulls last.
SELECT *
FROM flights
WHERE flight_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_id
    ORDER BY origin_city, destination_city, airline, price
) = 1

SELECT term, destination_city,
    CASE
        WHEN destination_city IS NULL THEN 'none'
        WHEN strip_accents(destination_city) = strip_accents(term) THEN 'equal'
        ELSE 'prefix'
    END AS match_kind,
    count(booking_id) AS bookings
FROM unnest(['Maravén', 'Sao Telvino', 'Mara', 'Río', 'Nulvária']) terms(term)
LEFT JOIN kept_bookings ON starts_with(strip_accents(destination_city), strip_accents(term))
GROUP BY term, destination_city

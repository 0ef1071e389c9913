SELECT booking_id, origin, product_type, airline, hotel_name
FROM (
    SELECT *, 'base' AS origin FROM build_booking_analytics
    UNION ALL
    SELECT *, 'document' FROM merge_incoming_records
)
WHERE CASE product_type
    WHEN 'flight' THEN airline IS NULL OR hotel_name IS NOT NULL
    WHEN 'hotel' THEN airline IS NOT NULL OR hotel_name IS NULL
    WHEN 'package' THEN airline IS NULL OR hotel_name IS NULL
END

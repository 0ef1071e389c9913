WITH paired AS (
    SELECT b.booking_id AS base_id, r.booking_id AS record_id,
        round(r.total_amount - b.total_amount, 2) AS total_difference,
        concat_ws(',',
            if(b.destination_city IS DISTINCT FROM r.destination_city, 'destination_city', NULL),
            if(b.product_type IS DISTINCT FROM r.product_type, 'product_type', NULL),
            if(b.status IS DISTINCT FROM r.status, 'status', NULL),
            if(abs(b.total_amount - r.total_amount) < 0.015, NULL, 'total_amount'),
            if(abs(b.approved_paid_amount - r.paid) < 0.015, NULL, 'paid')
        ) AS fields
    FROM build_booking_analytics b
    FULL JOIN first_records r ON r.booking_id = b.booking_id
)
SELECT coalesce(base_id, record_id) AS booking_id,
    CASE
        WHEN record_id IS NULL THEN 'base_only'
        WHEN base_id IS NULL THEN 'document_only'
        WHEN fields = '' THEN 'equal'
        ELSE 'different'
    END AS verdict,
    if(base_id = record_id, fields, NULL) AS differing_fields,
    total_difference
FROM paired

SELECT DISTINCT run_id, line_no, customer_id,
    r.customer_name AS document_name, c.customer_name AS known_name,
    r.customer_country AS document_country, c.country AS known_country,
    CASE
        WHEN document_country IS NOT DISTINCT FROM known_country THEN 'name'
        WHEN document_name IS NOT DISTINCT FROM known_name THEN 'country'
        ELSE 'both'
    END AS conflict
FROM incoming_records r
JOIN kept_customers c USING (customer_id)
WHERE r.customer_name IS DISTINCT FROM c.customer_name
    OR r.customer_country IS DISTINCT FROM c.country

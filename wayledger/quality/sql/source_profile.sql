SELECT source, count(content) AS raw_rows, count(content) - count(id) AS null_ids,
    count(id) - count(DISTINCT content) FILTER (WHERE id IS NOT NULL) AS exact_repeats,
    count(DISTINCT content) FILTER (WHERE id IS NOT NULL) - count(DISTINCT id) AS conflicting_rows,
    count(DISTINCT id) AS kept
FROM unnest(['customers', 'flights', 'hotels', 'bookings', 'payments']) sources(source)
LEFT JOIN source_rows USING (source)
GROUP BY source

WITH counted AS (
    SELECT count(*) - count(COLUMNS(*)) FROM build_booking_analytics
), listed AS (
    SELECT to_json(counted) AS counts, unnest(json_keys(counts)) AS column_name,
        generate_subscripts(json_keys(counts), 1)::INT AS position
    FROM counted
)
SELECT column_name, position,
    CASE
        WHEN column_name = 'booking_date' THEN 'date'
        WHEN column_name IN ('booking_year', 'booking_month') THEN 'int'
        WHEN regexp_matches(column_name, '_(amount|revenue|gap|pct)$') THEN 'double'
        WHEN starts_with(column_name, 'is_') THEN 'boolean'
        ELSE 'string'
    END AS data_type,
    true AS ok,
    json_extract(counts, column_name)::BIGINT AS nulls,
    100 * nulls / (SELECT nullif(count(*), 0) FROM build_booking_analytics) AS null_pct
FROM listed

WITH accepted AS (
    SELECT query_id, regexp_replace(stripped_sql, '[\s\pZ]*;$', '') AS text,
        regexp_extract(text, '(?i)\blimit[\s\pZ]+\d+$') AS ending,
        try_cast(regexp_extract(ending, '\d+') AS DOUBLE) AS asked
    FROM sanitize_sql_text
    JOIN guard_sql_statements USING (query_id)
    WHERE verdict = 'accepted'
)
SELECT query_id,
    CASE WHEN asked <= 200 THEN 'kept' WHEN asked > 200 THEN 'reduced' ELSE 'added' END AS action,
    least(asked, 200)::INT AS effective_limit,
    CASE action
        WHEN 'kept' THEN text
        WHEN 'reduced' THEN left(text, -length(ending)) || 'LIMIT 200'
        ELSE text || chr(10) || 'LIMIT 200'
    END AS executed_sql
FROM accepted

WITH fields AS (
    SELECT log_id, ts, source, unnest(string_split(message, chr(9))) AS field,
        generate_subscripts(string_split(message, chr(9)), 1) AS place
    FROM distinct_lines
    WHERE split_part(message, chr(9), 1) = 'REPORT'
), figures AS (
    SELECT *, split_part(field, ': ', 1) AS name,
        regexp_extract(field, ': ([0-9.]+) ..$', 1)::DOUBLE AS figure
    FROM fields
    WHERE regexp_full_match(field, '[^:]*: \d+(\.\d+)? (ms|MB)')
)
SELECT log_id, ts, source,
    arg_min(figure, place) FILTER (WHERE name = 'Init Duration') AS init_ms,
    arg_min(figure, place) FILTER (WHERE name = 'Duration') AS duration_ms,
    arg_min(figure, place) FILTER (WHERE name = 'Memory Size') AS memory_size_mb,
    arg_min(figure, place) FILTER (WHERE name = 'Max Memory Used') AS memory_used_mb
FROM figures
GROUP BY log_id, ts, source
HAVING init_ms IS NOT NULL

WITH parsed AS (
    SELECT *,
        [hex FOR hex IN regexp_extract_all(message, '[0-9a-f]+') IF length(hex) = 32][1] AS run,
        nullif(regexp_extract(message, 'Registros recibidos: (\d+)', 1), '') AS got,
        nullif(regexp_extract(message, 'anti-join: (\d+)', 1), '') AS known,
        nullif(regexp_extract(message, 'A incorporar: (\d+)', 1), '') AS fresh
    FROM distinct_lines
    WHERE source = 'merge' AND request_id IS NOT NULL
)
SELECT request_id, any_value(run ORDER BY ts, log_id) AS run_id,
    min(ts) AS started_at, max(ts) AS ended_at,
    try_cast(any_value(got ORDER BY ts, log_id) AS BIGINT) AS received,
    try_cast(any_value(known ORDER BY ts, log_id) AS BIGINT) AS already_present,
    try_cast(any_value(fresh ORDER BY ts, log_id) AS BIGINT) AS added,
    bool_or(starts_with(message, 'Backup:') IS TRUE) AS backed_up
FROM parsed
GROUP BY request_id

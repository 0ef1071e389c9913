SELECT run_id, row_number() OVER trace AS step, log_id, ts, source, message,
    (epoch_us(ts) - lag(epoch_us(ts)) OVER trace) // 1000 AS gap_ms
FROM (
    SELECT *, unnest(list_distinct(regexp_extract_all(message, '[0-9a-f]+'))) AS run_id
    FROM distinct_lines
)
WHERE length(run_id) = 32
WINDOW trace AS (PARTITION BY run_id ORDER BY ts, log_id)

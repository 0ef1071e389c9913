SELECT row_number() OVER (ORDER BY ts DESC, log_id DESC)::INT AS rank, log_id, ts, source, message
FROM distinct_lines
WHERE source IN ('extract', 'normalize', 'query', 'merge_error')
    AND regexp_matches(lower(message), 'error|exception|traceback|rechazad|descartad|fallo')
QUALIFY rank <= 50

SELECT log_id, ts,
    nullif(regexp_extract(message, 'QueryExecutionId: (\S*)', 1), '') AS execution_id,
    try_cast(regexp_extract(message, 'bytes escaneados: (\d*)', 1) AS BIGINT) AS scanned_bytes,
    (
        SELECT regexp_replace(sent.message, '^SQL ejecutado: ', '')
        FROM distinct_lines sent
        WHERE sent.source = 'query' AND sent.request_id = line.request_id
            AND starts_with(sent.message, 'SQL ejecutado: ')
        ORDER BY sent.ts DESC, sent.log_id DESC
        LIMIT 1
    ) AS executed_sql
FROM distinct_lines line
WHERE source = 'query' AND contains(message, 'bytes escaneados')

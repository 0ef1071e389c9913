SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY ts DESC, log_id DESC)::INT AS rank,
    log_id, ts, message
FROM distinct_lines
JOIN (VALUES
    ('merge_activity', 'merge', 60,
        'Tabla sabana|anti-join|A incorporar|Registros recibidos|Backup|Todos los booking_id'),
    ('sql_activity', 'query', 60, 'SQL ejecutado|RECHAZADO|QueryExecutionId'),
    ('discarded_rows', 'normalize', 50, 'FILA DESCARTADA'),
    ('rejected_sql', 'query', 50, 'RECHAZADO')
) panels(panel, source, lines, phrases) USING (source)
WHERE regexp_matches(message, phrases)
QUALIFY rank <= lines

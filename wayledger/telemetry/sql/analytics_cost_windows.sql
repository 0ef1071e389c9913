WITH usage AS (
    SELECT window_start, dimension AS meter, value
    FROM windowed_points
    WHERE namespace = 'agent' AND metric_name = 'TokenUsage' AND dimension IN ('input', 'output')
    UNION ALL
    SELECT window_start, 'bytes', value
    FROM windowed_points
    WHERE namespace = 'sql' AND metric_name = 'ProcessedBytes'
    UNION ALL
    SELECT time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(ts))), 'statement', 1
    FROM query_log
)
SELECT window_start,
    sum(if(meter = 'input', value, 0)) AS input_tokens,
    sum(if(meter = 'output', value, 0)) AS output_tokens,
    sum(if(meter = 'bytes', value, 0)) AS scanned_bytes,
    count(*) FILTER (WHERE meter = 'statement') AS statements
FROM usage
GROUP BY window_start

SELECT window_start, namespace, metric_name, dimension, stat,
    CASE stat
        WHEN 'sum' THEN sum(value)
        WHEN 'avg' THEN avg(value)
        WHEN 'max' THEN max(value)
        ELSE quantile_cont(value, 0.95)
    END AS value,
    count(*) AS points
FROM (
    SELECT *, unnest(CASE
        WHEN metric_name = 'ExecutionTime' THEN ['avg', 'max']
        WHEN metric_name = 'Duration' THEN ['p95']
        WHEN metric_name IN ('EngineExecutionTime', 'QueryQueueTime') THEN ['avg']
        ELSE ['sum']
    END) AS stat
    FROM windowed_points
)
GROUP BY window_start, namespace, metric_name, dimension, stat

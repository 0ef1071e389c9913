SELECT window_start, dimension AS component,
    sum(if(metric_name = 'Invocations', value, 0)) AS invocations,
    sum(if(metric_name = 'Errors', value, 0)) AS errors,
    sum(if(metric_name = 'Throttles', value, 0)) AS throttles,
    100 * errors / nullif(invocations, 0) AS error_pct,
    quantile_cont(value, 0.95) FILTER (WHERE metric_name = 'Duration') AS p95_ms
FROM windowed_points
WHERE namespace = 'function'
GROUP BY window_start, dimension

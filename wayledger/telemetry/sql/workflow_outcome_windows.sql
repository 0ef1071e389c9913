SELECT window_start,
    sum(if(metric_name = 'ExecutionsStarted', value, 0)) AS started,
    sum(if(metric_name = 'ExecutionsSucceeded', value, 0)) AS succeeded,
    sum(if(metric_name = 'ExecutionsFailed', value, 0)) AS failed,
    sum(if(metric_name = 'ExecutionsTimedOut', value, 0)) AS timed_out,
    avg(value) FILTER (WHERE metric_name = 'ExecutionTime') AS avg_time_ms,
    max(value) FILTER (WHERE metric_name = 'ExecutionTime') AS max_time_ms
FROM windowed_points
WHERE namespace = 'workflow'
GROUP BY window_start

SELECT if(namespace = 'workflow', 'workflow_failed', 'function_errors') AS alarm,
    window_start, sum(value) AS total, count(*) AS points
FROM windowed_points
WHERE (namespace, metric_name) IN (('workflow', 'ExecutionsFailed'), ('function', 'Errors'))
GROUP BY alarm, window_start
HAVING total > 0

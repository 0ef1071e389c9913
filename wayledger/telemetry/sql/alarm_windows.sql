WITH firing AS (
    SELECT if(namespace = 'workflow', 'workflow_failed', 'function_errors') AS alarm,
        window_start, sum(value) AS total
    FROM windowed_points
    WHERE (namespace, metric_name) IN (('workflow', 'ExecutionsFailed'), ('function', 'Errors'))
    GROUP BY alarm, window_start
    HAVING total > 0
), islands AS (
    SELECT *,
        epoch(window_start) - 300 * row_number() OVER (PARTITION BY alarm ORDER BY window_start)
            AS island
    FROM firing
)
SELECT alarm, window_start, total,
    min(window_start) OVER (PARTITION BY alarm, island) AS episode_start
FROM islands

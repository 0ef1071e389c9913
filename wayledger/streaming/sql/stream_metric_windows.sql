SELECT window_start, namespace, metric_name, dimension,
    count(*) AS points, sum(value) AS total, avg(value) AS mean, max(value) AS maximum,
    count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 600e6) AS late_points
FROM windowed_points
GROUP BY window_start, namespace, metric_name, dimension

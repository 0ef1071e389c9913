SELECT *, time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(ts))) AS window_start
FROM metric_points
WHERE value IS NOT NULL

SELECT time_bucket(INTERVAL 5 MINUTE, sent) AS window_start, verdict,
    count(*) AS statements, min(sent) AS first_ts, max(sent) AS last_ts
FROM (SELECT query_id, make_timestamp(epoch_us(ts)) AS sent FROM query_log)
JOIN guard_sql_statements USING (query_id)
GROUP BY window_start, verdict

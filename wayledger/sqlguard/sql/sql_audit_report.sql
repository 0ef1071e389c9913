SELECT make_timestamp(epoch_us(ts))::DATE AS day, verdict, detail,
    count(*) AS statements, count(DISTINCT sql_text) AS distinct_texts,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY day) AS share_pct,
    last(query_id ORDER BY ts, query_id) AS latest_query_id,
    last(sql_text ORDER BY ts, query_id) AS latest_sql
FROM query_log
JOIN guard_sql_statements USING (query_id)
GROUP BY day, verdict, detail

-- Latency profile per operation name over finished spans.
WITH s AS (
    SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 1000.0 AS d
    FROM spans QUALIFY row_number() OVER (PARTITION BY span_id) = 1
)
SELECT name, count(*) AS n, avg(d) AS mean_ms, max(d) AS max_ms, count(*) FILTER (WHERE d > 2000) AS n_slow
FROM s WHERE d IS NOT NULL GROUP BY name

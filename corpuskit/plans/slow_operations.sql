-- Spans that took strictly longer than two seconds.
WITH s AS (
    SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 1000.0 AS d
    FROM spans QUALIFY row_number() OVER (PARTITION BY span_id) = 1
)
SELECT span_id, trace_id, name, d AS duration_ms FROM s WHERE d > 2000

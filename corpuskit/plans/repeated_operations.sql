-- Operations repeated within a trace with the same name and inputs.
WITH s AS (
    SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 1000.0 AS d
    FROM spans QUALIFY row_number() OVER (PARTITION BY span_id) = 1
)
SELECT trace_id, name, inputs, count(*) AS n_calls FROM s GROUP BY trace_id, name, inputs HAVING count(*) > 1

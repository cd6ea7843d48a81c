-- Rule rating of every trace from its slow and repeated operations.
WITH s AS (
    SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 1000.0 AS d
    FROM spans QUALIFY row_number() OVER (PARTITION BY span_id) = 1
)
, g AS (
    SELECT trace_id, count(*) AS n, coalesce(bool_or(d > 2000), false) AS slow FROM s GROUP BY trace_id, name, inputs
), t AS (
    SELECT trace_id, bool_or(slow) AS has_slow, bool_or(n > 1) AS has_redundant FROM g GROUP BY trace_id
)
SELECT trace_id, has_slow, has_redundant,
       CASE CAST(has_slow AS INTEGER) + CAST(has_redundant AS INTEGER)
            WHEN 0 THEN 'optimal' WHEN 1 THEN 'acceptable' ELSE 'needs_improvement' END AS rating
FROM t

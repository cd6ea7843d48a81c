-- Rule trace rating against the judge trace_quality verdict, as counts per pair.
WITH s AS (
    SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 1000.0 AS d
    FROM spans QUALIFY row_number() OVER (PARTITION BY span_id) = 1
)
, g AS (
    SELECT trace_id, count(*) AS n, coalesce(bool_or(d > 2000), false) AS slow FROM s GROUP BY trace_id, name, inputs
), t AS (
    SELECT trace_id, bool_or(slow) AS has_slow, bool_or(n > 1) AS has_redundant FROM g GROUP BY trace_id
)
, rated AS (
SELECT trace_id, has_slow, has_redundant,
       CASE CAST(has_slow AS INTEGER) + CAST(has_redundant AS INTEGER)
            WHEN 0 THEN 'optimal' WHEN 1 THEN 'acceptable' ELSE 'needs_improvement' END AS rating
FROM t
), a AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN NULL
                WHEN lower(trim(value)) IN ('true', 'yes', 'pass') THEN 1.0
                WHEN lower(trim(value)) IN ('false', 'no', 'fail') THEN 0.0
                WHEN regexp_full_match(lower(trim(value)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE)
           END AS x
    FROM assessments QUALIFY row_number() OVER (PARTITION BY assessment_id) = 1
)
, verdict AS (
    SELECT trace_id, lower(trim(arg_max(value, (created_ts, assessment_id)))) AS judge_rating
    FROM a
    WHERE name = 'trace_quality' AND source_type = 'LLM_JUDGE' AND value IS NOT NULL AND error IS NULL
    GROUP BY trace_id
)
SELECT r.rating AS rule_rating, v.judge_rating, count(*) AS n
FROM rated r JOIN verdict v ON r.trace_id = v.trace_id
GROUP BY r.rating, v.judge_rating

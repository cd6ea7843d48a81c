-- Confusion counts of judge against human relevance scores.
WITH a AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN NULL
                WHEN lower(trim(value)) IN ('true', 'yes', 'pass') THEN 1.0
                WHEN lower(trim(value)) IN ('false', 'no', 'fail') THEN 0.0
                WHEN regexp_full_match(lower(trim(value)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE)
           END AS x
    FROM assessments QUALIFY row_number() OVER (PARTITION BY assessment_id) = 1
)
, latest AS (
    SELECT trace_id, source_type, round(arg_max(x, (created_ts, assessment_id))) AS s
    FROM a WHERE name = 'relevance' AND x IS NOT NULL AND source_type IN ('LLM_JUDGE', 'HUMAN')
    GROUP BY trace_id, source_type
), pairs AS (
    SELECT j.trace_id, CAST(j.s AS INTEGER) AS judge_score, CAST(h.s AS INTEGER) AS human_score
    FROM latest j JOIN latest h ON j.trace_id = h.trace_id
    WHERE j.source_type = 'LLM_JUDGE' AND h.source_type = 'HUMAN'
)
SELECT judge_score, human_score, count(*) AS n FROM pairs GROUP BY judge_score, human_score

-- Traces with both a judge and a human relevance assessment.
WITH a AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN NULL
                WHEN lower(trim(value)) IN ('true', 'yes', 'pass') THEN 1.0
                WHEN lower(trim(value)) IN ('false', 'no', 'fail') THEN 0.0
                WHEN regexp_full_match(lower(trim(value)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE)
           END AS x
    FROM assessments QUALIFY row_number() OVER (PARTITION BY assessment_id) = 1
)
SELECT trace_id FROM traces
WHERE trace_id IN (
    SELECT trace_id FROM a WHERE name = 'relevance'
    GROUP BY trace_id
    HAVING bool_or(source_type = 'LLM_JUDGE') AND bool_or(source_type = 'HUMAN')
)

-- Run-level metric per evaluation run and scorer name.
WITH a AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN NULL
                WHEN lower(trim(value)) IN ('true', 'yes', 'pass') THEN 1.0
                WHEN lower(trim(value)) IN ('false', 'no', 'fail') THEN 0.0
                WHEN regexp_full_match(lower(trim(value)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE)
           END AS x
    FROM assessments QUALIFY row_number() OVER (PARTITION BY assessment_id) = 1
)
SELECT run_id, name, count(*) AS n,
       count(*) FILTER (WHERE error IS NOT NULL OR value IS NULL) AS n_error,
       count(x) AS n_numeric, avg(x) AS mean_value
FROM a WHERE run_id IS NOT NULL GROUP BY run_id, name

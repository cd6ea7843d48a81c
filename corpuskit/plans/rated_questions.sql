-- Questions whose answers people have scored, each with its best answer.
WITH req AS (
    SELECT * FROM inference_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1
), a AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN NULL
                WHEN lower(trim(value)) IN ('true', 'yes', 'pass') THEN 1.0
                WHEN lower(trim(value)) IN ('false', 'no', 'fail') THEN 0.0
                WHEN regexp_full_match(lower(trim(value)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value) AS DOUBLE)
           END AS x
    FROM assessments QUALIFY row_number() OVER (PARTITION BY assessment_id) = 1
), human AS (
    SELECT trace_id, CAST(round(arg_max(x, (created_ts, assessment_id))) AS INTEGER) AS score
    FROM a WHERE name = 'relevance' AND x IS NOT NULL AND source_type = 'HUMAN' GROUP BY trace_id
), said AS (
    SELECT request_id, request_ts,
           CASE WHEN (CASE WHEN json_valid(request) THEN json_type(request) = 'OBJECT' ELSE false END) THEN
               list_filter(from_json(request -> '$.input', '[{"role": "VARCHAR", "content": "VARCHAR"}]'),
                           lambda m: m.role = 'user')[-1].content END AS asked,
           CASE WHEN (CASE WHEN json_valid(response) THEN json_type(response) = 'OBJECT' ELSE false END)
                THEN json_extract_string(response, '$.output[0].content[0].text') END AS answer
    FROM req
), rated AS (
    SELECT regexp_replace(asked, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS question, answer, score, request_id, request_ts
    FROM said JOIN (SELECT DISTINCT trace_id, request_id FROM traces) USING (request_id) JOIN human USING (trace_id)
    WHERE answer IS NOT NULL
), known AS (
    SELECT DISTINCT regexp_replace(line, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS question FROM eval_questions
)
SELECT question, answer AS best_answer, score, request_id, count(*) OVER (PARTITION BY question) AS n_rated,
       question IN (SELECT question FROM known) AS in_eval_set
FROM rated WHERE question <> ''
QUALIFY row_number() OVER (PARTITION BY question ORDER BY score DESC, request_ts DESC, request_id) = 1

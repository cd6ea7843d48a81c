-- Questions of each session in time order, with first and last request time.
WITH req AS (
    SELECT * FROM inference_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
, q AS (
    SELECT session_id, request_id, request_ts,
           CASE WHEN (CASE WHEN json_valid(request) THEN json_type(request) = 'OBJECT' ELSE false END) THEN
               list_filter(from_json(request -> '$.input', '[{"role": "VARCHAR", "content": "VARCHAR"}]'),
                           lambda m: m.role = 'user')[-1].content END AS question
    FROM req WHERE session_id IS NOT NULL AND session_id <> ''
)
SELECT session_id, count(*) AS n_requests, min(request_ts) AS first_ts, max(request_ts) AS last_ts,
       list(question ORDER BY request_ts, request_id) AS questions
FROM q GROUP BY session_id

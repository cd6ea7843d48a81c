-- Daily volume, errors, sessions and latency per serving endpoint.
WITH req AS (
    SELECT * FROM inference_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
SELECT endpoint_name, CAST(request_ts AS DATE) AS day, count(*) AS n_requests,
       count(*) FILTER (WHERE status_code <> 200) AS n_errors,
       count(*) FILTER (WHERE status_code <> 200) / count(*) AS error_rate,
       count(DISTINCT CASE WHEN session_id <> '' THEN session_id END) AS n_sessions,
       avg(execution_ms) AS mean_ms, max(execution_ms) AS max_ms
FROM req GROUP BY endpoint_name, CAST(request_ts AS DATE)

WITH requests AS (
  SELECT DISTINCT ON (request_id) * FROM inference_log WHERE session_id <> ''
), asked AS (
  SELECT session_id, request_ts,
    CASE WHEN json_valid(request) AND json_type(request) = 'OBJECT' THEN
      list_filter(from_json(request, '{"input":[{"role":"VARCHAR","content":"VARCHAR"}]}').input, lambda m: m.role = 'user')[-1].content
    END IS NOT NULL AS question
  FROM requests
), marked AS (
  SELECT *, coalesce(request_ts - lag(request_ts) OVER w >= INTERVAL 30 MINUTE, false)::INT AS paused
  FROM asked WINDOW w AS (PARTITION BY session_id ORDER BY request_ts)
), numbered AS (
  SELECT *, 1 + sum(paused) OVER (PARTITION BY session_id ORDER BY request_ts) AS visit FROM marked
)
SELECT session_id, visit::BIGINT, min(request_ts), max(request_ts), count(*), count(*) FILTER (question)
FROM numbered GROUP BY session_id, visit

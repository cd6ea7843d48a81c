WITH requests AS (
  SELECT DISTINCT ON (request_id) * FROM inference_log
), answers AS (
  SELECT request_id, request_ts,
    CASE WHEN json_valid(response) THEN json_extract_string(response, '$.output[0].content[0].text') END AS answer
  FROM requests
), cited AS (
  -- Digits before an id belong to it or spoil it, so they are matched along and sorted out afterwards.
  SELECT request_id, request_ts, unnest(regexp_extract_all(answer, '[0-9]+\.[0-9]+(?:v[0-9]+)?')) AS citation FROM answers
), counted AS (
  SELECT request_id, request_ts, citation, count(*) AS n FROM cited
  WHERE regexp_full_match(citation, '[0-9]{4}\.[0-9]{4,7}(v[0-9]+)?') GROUP BY ALL
)
SELECT c.request_id, c.citation, any_value(c.n),
  CASE WHEN count(p.paper_id) = 0 THEN 'unknown' WHEN min(p.ingest_ts) <= any_value(c.request_ts) THEN 'known' ELSE 'later' END
FROM counted c LEFT JOIN papers p
  ON p.paper_id = c.citation OR (c.citation NOT LIKE '%v%' AND regexp_replace(p.paper_id, 'v[0-9]+$', '') = c.citation)
GROUP BY c.request_id, c.citation

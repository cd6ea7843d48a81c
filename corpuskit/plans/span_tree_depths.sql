WITH RECURSIVE s AS (
  SELECT DISTINCT ON (span_id) trace_id, span_id, parent_span_id
  FROM (SELECT trace_id, span_id, parent_span_id FROM spans UNION ALL SELECT trace_id, span_id, parent_span_id FROM nested_spans)
), linked AS (
  SELECT s.trace_id, s.span_id, p.span_id AS parent FROM s LEFT JOIN s p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
), tree AS (
  SELECT trace_id, span_id, 1 AS depth FROM linked WHERE parent IS NULL
  UNION ALL
  SELECT l.trace_id, l.span_id, t.depth + 1 FROM tree t JOIN linked l ON l.trace_id = t.trace_id AND l.parent = t.span_id
), children AS (
  SELECT trace_id, max(n) AS n FROM (SELECT trace_id, parent, count(*) AS n FROM linked WHERE parent IS NOT NULL GROUP BY ALL) GROUP BY trace_id
)
SELECT l.trace_id, count(*), count(*) FILTER (l.parent IS NULL), coalesce(max(t.depth), 0)::BIGINT, coalesce(any_value(c.n), 0), count(*) FILTER (t.depth IS NULL)
FROM linked l LEFT JOIN tree t ON t.trace_id = l.trace_id AND t.span_id = l.span_id LEFT JOIN children c ON c.trace_id = l.trace_id
GROUP BY l.trace_id

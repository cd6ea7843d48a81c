-- Time per operation name, with and without the time in which called operations run.
WITH runs AS (
    SELECT trace_id, span_id, parent_span_id, name, epoch_us(start_ts) AS a, epoch_us(end_ts) AS b
    FROM (SELECT trace_id, span_id, parent_span_id, name, start_ts, end_ts FROM spans
          UNION ALL SELECT trace_id, span_id, parent_span_id, name, start_ts, end_ts FROM nested_spans)
    WHERE end_ts >= start_ts QUALIFY row_number() OVER (PARTITION BY span_id) = 1
), called AS (
    SELECT p.span_id, greatest(c.a, p.a) AS a, least(c.b, p.b) AS b
    FROM runs c JOIN runs p ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id AND c.span_id <> p.span_id
), ordered AS (
    SELECT span_id, a, b, max(b) OVER (PARTITION BY span_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM called WHERE b > a
), busy AS (
    SELECT span_id, sum(greatest(b - greatest(a, coalesce(reached, a)), 0)) AS busy FROM ordered GROUP BY span_id
), names AS (
    SELECT name, count(*) AS n, sum(b - a) AS total, sum(b - a - coalesce(busy, 0)) AS own
    FROM runs LEFT JOIN busy USING (span_id) GROUP BY name
)
SELECT name, n AS n_spans, total / 1000 AS total_ms, own / 1000 AS own_ms, own / nullif(sum(own) OVER (), 0) AS own_share FROM names

-- Count and percentage of raw text-element lengths in six half-open buckets, per batch and overall.
WITH docs AS (
    SELECT DISTINCT path, parsed_content, processed FROM parsed_docs
), els AS (
    SELECT processed, unnest(json_extract(parsed_content, '$.document.elements[*]')) AS el
    FROM docs
    WHERE (CASE WHEN json_valid(parsed_content) THEN json_type(parsed_content) = 'OBJECT' ELSE false END)
), lengths AS (
    SELECT processed, CAST(length(el ->> 'content') AS BIGINT) AS len
    FROM els
    WHERE el ->> 'type' = 'text' AND el ->> 'content' IS NOT NULL
    UNION ALL
    SELECT DISTINCT processed, NULL FROM parsed_docs
)
, tagged AS (
    SELECT processed, len FROM lengths
    UNION ALL
    SELECT NULL, len FROM lengths
), buckets(bucket, lower_edge, upper_edge) AS (
    VALUES ('0-100', 0, 100), ('100-200', 100, 200), ('200-300', 200, 300),
           ('300-500', 300, 500), ('500-1000', 500, 1000), ('1000+', 1000, NULL)
), grid AS (
    SELECT DISTINCT t.processed, b.bucket, b.lower_edge, b.upper_edge FROM tagged t, buckets b
)
SELECT g.processed, g.bucket,
       count(t.len) AS n,
       100.0 * count(t.len) / nullif(sum(count(t.len)) OVER (PARTITION BY g.processed), 0) AS pct
FROM grid g
LEFT JOIN tagged t
  ON g.processed IS NOT DISTINCT FROM t.processed
 AND t.len >= g.lower_edge AND (g.upper_edge IS NULL OR t.len < g.upper_edge)
GROUP BY g.processed, g.bucket

-- Interpolated quartiles, whiskers at 1.5 IQR and outlier counts of raw text-element lengths.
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
, q AS (
    SELECT processed,
           quantile_cont(len, 0.25) AS q1, quantile_cont(len, 0.5) AS q2, quantile_cont(len, 0.75) AS q3
    FROM lengths
    GROUP BY GROUPING SETS ((processed), ())
), tagged AS (
    SELECT processed, len FROM lengths
    UNION ALL
    SELECT NULL, len FROM lengths
)
SELECT q.processed, q.q1, q.q2, q.q3,
       min(len) FILTER (WHERE len >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(len) FILTER (WHERE len <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE len < q1 - 1.5 * (q3 - q1) OR len > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN tagged t ON q.processed IS NOT DISTINCT FROM t.processed
GROUP BY q.processed, q.q1, q.q2, q.q3

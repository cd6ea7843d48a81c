-- Count, minimum, maximum and mean of raw text-element lengths, per batch and overall (processed null).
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
SELECT processed, count(len) AS n, min(len) AS min_len, max(len) AS max_len, avg(len) AS mean_len
FROM lengths
GROUP BY GROUPING SETS ((processed), ())

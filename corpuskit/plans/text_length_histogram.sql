-- Counts of raw text-element lengths in 30 equal-width bins from the minimum to the maximum.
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
)
, bounds AS (
    SELECT CASE WHEN min(len) = max(len) THEN min(len) - 0.5 ELSE min(len) END::DOUBLE AS lo,
           CASE WHEN min(len) = max(len) THEN max(len) + 0.5 ELSE max(len) END::DOUBLE AS hi
    FROM lengths
), binned AS (
    SELECT least(floor((len - lo) / ((hi - lo) / 30)), 29)::INTEGER AS bin FROM lengths, bounds
)
SELECT b.bin::INTEGER AS bin,
       lo + b.bin * ((hi - lo) / 30) AS bin_lo,
       lo + b.bin * ((hi - lo) / 30) + ((hi - lo) / 30) AS bin_hi,
       (SELECT count(*) FROM binned WHERE binned.bin = b.bin) AS n
FROM range(30) b(bin), bounds

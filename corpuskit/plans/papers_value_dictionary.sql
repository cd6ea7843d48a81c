-- Twenty most frequent values, with counts, of the papers text columns.
WITH v AS (
    SELECT 'pdf_url' AS column_name, pdf_url AS value FROM papers
    UNION ALL SELECT 'summary', summary FROM papers
    UNION ALL SELECT 'title', title FROM papers
    UNION ALL SELECT 'volume_path', volume_path FROM papers
), c AS (
    SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY column_name, value
)
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank, value, n
FROM c
QUALIFY rank <= 20

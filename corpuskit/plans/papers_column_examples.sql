-- Three distinct example values per papers column, smallest MD5 first.
WITH v AS (
    SELECT 'paper_id' AS column_name, paper_id AS value FROM papers
    UNION ALL SELECT 'title', title FROM papers
    UNION ALL SELECT 'summary', summary FROM papers
    UNION ALL SELECT 'pdf_url', pdf_url FROM papers
    UNION ALL SELECT 'published', CAST(published AS VARCHAR) FROM papers
    UNION ALL SELECT 'processed', CAST(processed AS VARCHAR) FROM papers
    UNION ALL SELECT 'volume_path', volume_path FROM papers
    UNION ALL SELECT 'ingest_ts', strftime(ingest_ts, '%Y-%m-%d %H:%M:%S') FROM papers
), d AS (
    SELECT DISTINCT column_name, value FROM v WHERE value IS NOT NULL
)
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY md5(value), value) AS INTEGER) AS n, value
FROM d
QUALIFY n <= 3

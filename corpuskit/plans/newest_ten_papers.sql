-- The ten most recently submitted current papers.
WITH cur AS (
    SELECT * FROM papers
    QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY processed DESC, ingest_ts DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY published DESC NULLS LAST, paper_id) AS INTEGER) AS rank,
       paper_id, title, published
FROM cur
ORDER BY published DESC NULLS LAST, paper_id
LIMIT 10

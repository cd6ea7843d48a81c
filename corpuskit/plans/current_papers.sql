-- Newest stored row of every paper.
WITH cur AS (
    SELECT * FROM papers
    QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY processed DESC, ingest_ts DESC) = 1
)
SELECT paper_id, title, authors, summary, pdf_url, published, processed, volume_path, ingest_ts FROM cur

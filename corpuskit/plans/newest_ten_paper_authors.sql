-- Authors of the ten most recently submitted current papers, by position.
WITH cur AS (
    SELECT * FROM papers
    QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY processed DESC, ingest_ts DESC) = 1
)
, top AS (
    SELECT paper_id, authors FROM cur ORDER BY published DESC NULLS LAST, paper_id LIMIT 10
)
SELECT paper_id, CAST(g.i - 1 AS INTEGER) AS position, authors[g.i] AS author
FROM top, LATERAL (SELECT unnest(range(1, coalesce(len(authors), 0) + 1)) AS i) g

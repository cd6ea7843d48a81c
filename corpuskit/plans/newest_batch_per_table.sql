-- Newest batch stamp of each stored corpus table, as text.
SELECT 'papers' AS table_name, CAST(max(processed) AS VARCHAR) AS latest_version FROM papers
UNION ALL
SELECT 'parsed_docs', CAST(max(processed) AS VARCHAR) FROM parsed_docs

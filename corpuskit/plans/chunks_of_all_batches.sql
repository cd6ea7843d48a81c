-- Chunks of every parsed batch: text elements of readable documents,
-- keyed, cleaned and enriched with the current metadata row of each paper.
WITH docs AS (
    SELECT DISTINCT path, parsed_content, processed FROM parsed_docs
), readable AS (
    SELECT string_split(replace(path, '.pdf', ''), '/')[-1] AS paper_id,
           processed,
           json_extract(parsed_content, '$.document.elements[*]') AS els
    FROM docs
    WHERE (CASE WHEN json_valid(parsed_content) THEN json_type(parsed_content) = 'OBJECT' ELSE false END)
), elements AS (
    SELECT paper_id, processed,
           unnest(els) AS el,
           unnest(range(len(els))) AS position
    FROM readable
), chunks AS (
    SELECT paper_id,
           coalesce(el ->> 'id', '') AS chunk_id,
           CAST(position AS INTEGER) AS position,
           paper_id || '_' || coalesce(el ->> 'id', '') AS id,
           trim(regexp_replace(
                regexp_replace(coalesce(el ->> 'content', ''),
                    '([\p{L}\p{N}_])-[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\n[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([\p{L}\p{N}_])',
                    '\1\2', 'g'),
                '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS text,
           processed
    FROM elements
    WHERE el ->> 'type' = 'text'
), meta AS (
    SELECT paper_id, title, summary,
           coalesce(array_to_string(list_filter(authors, lambda a: a IS NOT NULL), ', '), '') AS authors,
           CAST(published // 100000000 AS INTEGER) AS year,
           CAST((published // 1000000) % 100 AS INTEGER) AS month,
           CAST((published // 10000) % 100 AS INTEGER) AS day
    FROM papers
    QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY processed DESC, ingest_ts DESC) = 1
)
SELECT c.paper_id, c.chunk_id, c.position, c.id, c.text, m.title, m.summary, m.authors,
       m.year, m.month, m.day, c.processed
FROM chunks c LEFT JOIN meta m USING (paper_id)

-- Whether each served answer is a 150-250 word post with 2-3 hashtags and a paper id.
WITH req AS (
    SELECT * FROM inference_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
, ans AS (
    SELECT request_id, endpoint_name, status_code,
           CASE WHEN (CASE WHEN json_valid(response) THEN json_type(response) = 'OBJECT' ELSE false END)
                THEN json_extract_string(response, '$.output[0].content[0].text') END AS answer,
           CASE WHEN (CASE WHEN json_valid(response) THEN json_type(response) = 'OBJECT' ELSE false END)
                THEN json_array_length(response, '$.output') END AS n_items
    FROM req
), words AS (
    SELECT request_id, answer,
           CAST(len(regexp_extract_all(answer, '[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS INTEGER) AS n_words,
           CAST(len(regexp_extract_all(answer, '#[\p{L}\p{N}_]')) AS INTEGER) AS n_hashtags,
           regexp_matches(answer, '[0-9]{4}\.[0-9]{4,7}') AS has_paper_id
    FROM ans WHERE answer IS NOT NULL
)
SELECT request_id, n_words, n_hashtags, has_paper_id,
       n_words BETWEEN 150 AND 250 AND n_hashtags BETWEEN 2 AND 3 AND has_paper_id AS format_ok
FROM words

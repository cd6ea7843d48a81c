-- Each tool call with its parsed arguments and its output parts joined in order.
WITH items AS (
    SELECT * FROM chat_items QUALIFY row_number() OVER (PARTITION BY conv_id, seq) = 1
)
, calls AS (
    SELECT conv_id, call_id, name,
           coalesce((CASE WHEN json_valid(arguments) THEN json_type(arguments) = 'OBJECT' ELSE false END), false) AS args_valid,
           json_extract_string(CASE WHEN (CASE WHEN json_valid(arguments) THEN json_type(arguments) = 'OBJECT' ELSE false END) THEN arguments END, '$.query') AS query
    FROM items WHERE item_type = 'function_call'
), outs AS (
    SELECT conv_id, call_id, coalesce(string_agg(content, '' ORDER BY seq), '') AS output, count(*) AS n_parts
    FROM items WHERE item_type = 'function_call_output'
    GROUP BY conv_id, call_id
), pairs AS (
    SELECT c.conv_id, c.call_id, c.name, c.args_valid, c.query, o.output,
           CAST(coalesce(o.n_parts, 0) AS INTEGER) AS n_parts
    FROM calls c LEFT JOIN outs o ON c.conv_id = o.conv_id AND c.call_id = o.call_id
)
SELECT * FROM pairs

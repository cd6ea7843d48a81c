-- Next step of each conversation from its last item, and the step cap.
WITH items AS (
    SELECT * FROM chat_items QUALIFY row_number() OVER (PARTITION BY conv_id, seq) = 1
)
, agg AS (
    SELECT conv_id,
           arg_max({'role': role, 'item_type': item_type}, seq) AS last_item,
           count(*) FILTER (WHERE item_type = 'function_call') AS calls,
           coalesce(bool_or(role = 'assistant'), false) AS spoke
    FROM items GROUP BY conv_id
)
SELECT conv_id,
       CASE WHEN last_item.role = 'assistant' THEN 'done'
            WHEN last_item.item_type = 'function_call' THEN 'run_tool'
            ELSE 'call_model' END AS next_step,
       CAST(calls AS INTEGER) AS n_calls,
       CAST(2 * calls + CASE WHEN spoke THEN 1 ELSE 0 END AS INTEGER) AS n_steps,
       2 * calls + CASE WHEN spoke THEN 1 ELSE 0 END >= 10 AS cap_reached
FROM agg

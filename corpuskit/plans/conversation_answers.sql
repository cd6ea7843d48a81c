-- Content of the last completed output item of each conversation.
WITH items AS (
    SELECT * FROM chat_items QUALIFY row_number() OVER (PARTITION BY conv_id, seq) = 1
)
SELECT conv_id, arg_max({'c': content}, seq).c AS answer, CAST(count(*) AS INTEGER) AS n_done
FROM items WHERE item_type = 'response.output_item.done'
GROUP BY conv_id

-- Message history of each conversation, with the system prompt prepended.
WITH items AS (
    SELECT * FROM chat_items QUALIFY row_number() OVER (PARTITION BY conv_id, seq) = 1
)
SELECT conv_id,
       list_concat(
           [{'role': 'system', 'item_type': 'message', 'content': 'You are a careful research assistant.',
             'call_id': NULL::VARCHAR, 'name': NULL::VARCHAR, 'arguments': NULL::VARCHAR}],
           list({'role': role, 'item_type': item_type, 'content': content, 'call_id': call_id,
                 'name': name, 'arguments': arguments} ORDER BY seq)) AS messages
FROM items
GROUP BY conv_id

SELECT order_key, unnest(if(merge_action IN ('inserted', 'updated'), later.content, earlier.content)),
       earlier.content.order_status AS previous_status, merge_action
FROM (
    SELECT order_key, arg_max(state, state.version) FILTER (stored) AS earlier,
           arg_max(state, state.version) FILTER (NOT stored) AS later,
           CASE WHEN earlier IS NULL THEN 'inserted' WHEN later IS NULL THEN 'kept'
                WHEN later['version'] < earlier['version'] THEN 'stale'
                WHEN later['content'] IS DISTINCT FROM earlier['content'] THEN 'updated' ELSE 'unchanged' END
                    AS merge_action
    FROM (
        SELECT order_key, loaded_at < '2023-03-01' AS stored,
               {version: struct_pack(update_ts, load_id),
                content: struct_pack(user_key, restaurant_key, date_text := doc ->> 'date', order_status)} AS state
        FROM order_versions
    )
    GROUP BY order_key
)

SELECT (row_number() OVER (ORDER BY update_ts, object_id))::INT AS page_position, object_id, update_ts, object_value
FROM current_documents
WHERE feed = 'orders' AND update_ts
    > coalesce((SELECT last_update_ts FROM stored_settings WHERE workflow_key = 'ordersystem_orders'), '2022-01-01')
QUALIFY page_position <= 50

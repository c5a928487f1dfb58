SELECT object_id, load_id, update_ts, object_value, max(update_ts) OVER () AS batch_max_ts
FROM current_documents
WHERE feed = 'orders'
  AND update_ts >= coalesce((SELECT last_update_ts FROM stored_settings WHERE workflow_key = 'dm_orders'), '2022-01-01')

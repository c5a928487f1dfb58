SELECT object_id AS order_key, load_id, update_ts, loaded_at, is_current, doc,
       doc ->> '$.user.id' AS user_key, doc ->> '$.restaurant.id' AS restaurant_key,
       doc ->> 'final_status' AS order_status, as_time(doc -> 'date') AS order_ts,
       coalesce(is_current AND order_status = 'CLOSED' AND order_ts IS NOT NULL, false) AS is_closed
FROM document_versions
WHERE feed = 'orders'

SELECT object_id, load_id, update_ts, object_value, doc ->> 'final_status' AS order_status
FROM current_documents
WHERE feed = 'orders'

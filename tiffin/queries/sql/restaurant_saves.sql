SELECT object_id AS restaurant_key, update_ts, load_id, doc, doc ->> 'name' AS restaurant_name
FROM document_versions
WHERE feed = 'restaurants' AND restaurant_name IS NOT NULL AND update_ts > '2022-01-01' AND update_ts < '2099-12-31'
QUALIFY load_id = max(load_id) OVER (PARTITION BY object_id, update_ts)

SELECT *, row_number() OVER (PARTITION BY feed, object_id ORDER BY update_ts DESC, load_id DESC) = 1 AS is_current
FROM landed_rows
WHERE doc IS NOT NULL

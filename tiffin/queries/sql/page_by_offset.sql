SELECT row_number() OVER (ORDER BY update_ts DESC, object_id) - 1 AS list_position, object_id, update_ts, object_value
FROM current_documents
WHERE feed = 'deliveries'
QUALIFY list_position BETWEEN 100 AND 149

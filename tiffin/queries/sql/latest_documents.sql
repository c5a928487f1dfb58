SELECT feed, object_id, load_id, object_value, update_ts FROM current_documents

SELECT id, event_ts, event_type, event_value, max(id) OVER () AS next_cursor
FROM outbox_events
WHERE id > coalesce((SELECT last_id FROM stored_settings WHERE workflow_key = 'bonussystem_events'), -1)

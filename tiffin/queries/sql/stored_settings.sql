SELECT workflow_key, as_time(doc -> 'last_update_ts') AS last_update_ts,
       try_cast(as_whole(doc -> 'last_id') AS BIGINT) AS last_id
FROM (SELECT workflow_key, try_cast(workflow_settings AS JSON) AS doc FROM workflow_state)

SELECT w.workflow_key, cursor_before, used_default, count(load_id) AS rows_read,
       coalesce(date_trunc('second', max(update_ts)), cursor_before) AS cursor_after,
       json_object('last_update_ts', strftime(cursor_after, '%Y-%m-%d %H:%M:%S'))::VARCHAR AS workflow_settings
FROM (
    SELECT feed, 'dm_' || feed AS workflow_key, coalesce(last_update_ts, '2022-01-01') AS cursor_before,
           last_update_ts IS NULL AS used_default
    FROM unnest(['users', 'restaurants', 'orders', 'couriers', 'deliveries']) f(feed)
    LEFT JOIN stored_settings s ON s.workflow_key = 'dm_' || feed
) w
LEFT JOIN document_versions v ON v.feed = w.feed AND update_ts >= cursor_before
GROUP BY 1, 2, 3

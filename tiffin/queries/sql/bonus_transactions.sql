SELECT id, event_ts, doc, doc ->> 'order_id' AS order_key,
       order_key IS NOT NULL AND id = max(id) OVER (PARTITION BY order_key) AS is_current
FROM outbox_events
WHERE event_type = 'bonus_transaction' AND doc IS NOT NULL

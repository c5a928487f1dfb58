SELECT 'events' AS feed, id, event_ts, event_type, event_value FROM outbox_events WHERE id > -1 AND doc IS NOT NULL
UNION ALL BY NAME
SELECT 'users' AS feed, id, arg_max(order_user_id, loaded_at) AS order_user_id
FROM bonus_users WHERE id > -1 AND order_user_id IS NOT NULL GROUP BY id
UNION ALL BY NAME
SELECT 'ranks' AS feed, id, rank_name, bonus_percent, min_payment_threshold
FROM bonus_ranks WHERE id > -1 AND length(rank_name) <= 2048 AND bonus_percent >= 0 AND min_payment_threshold >= 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1

SELECT id, last(order_user_id ORDER BY u.loaded_at) AS order_user_id, max(u.loaded_at) AS loaded_at,
       CASE WHEN max(u.loaded_at) < '2023-03-01' THEN 'kept'
            WHEN min(u.loaded_at) < '2023-03-01' THEN 'overwritten' ELSE 'inserted' END AS merge_action
FROM bonus_users u
GROUP BY id

SELECT delivery_key, d.order_key, if(o.order_key IS NULL, 'pending', 'matched') AS match_state,
       order_status, restaurant_key, order_ts
FROM delivery_versions d LEFT JOIN order_versions o ON o.order_key = d.order_key AND o.is_current
WHERE d.is_current AND d.order_key IS NOT NULL

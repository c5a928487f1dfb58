SELECT DISTINCT order_key, order_ts, user_key, restaurant_key, product_key
FROM current_order_items
WHERE is_closed AND product_key IS NOT NULL

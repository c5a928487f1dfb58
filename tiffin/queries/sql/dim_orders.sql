SELECT order_key, user_key, o.restaurant_key, active_from AS restaurant_active_from, order_ts, order_status
FROM order_versions o
JOIN dim_users USING (user_key)
JOIN dim_restaurants r ON r.restaurant_key = o.restaurant_key AND order_ts >= active_from AND order_ts < active_to
WHERE is_current AND order_status IS NOT NULL

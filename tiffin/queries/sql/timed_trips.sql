SELECT d.*, o.order_ts, o.restaurant_key,
       date_diff('second', date_trunc('second', o.order_ts), d.delivery_date) AS seconds
FROM delivery_versions d JOIN order_versions o USING (order_key)
WHERE d.is_current AND d.delivery_date IS NOT NULL AND o.is_closed

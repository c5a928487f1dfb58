SELECT delivery_key, order_key, delivery_date, rate,
       order_sum::DECIMAL(14, 2) AS order_total_sum, tip::DECIMAL(14, 2) AS tip_sum
FROM delivery_versions SEMI JOIN dim_deliveries USING (delivery_key) SEMI JOIN dim_orders USING (order_key)
WHERE is_current AND rate IS NOT NULL AND order_sum IS NOT NULL AND tip IS NOT NULL

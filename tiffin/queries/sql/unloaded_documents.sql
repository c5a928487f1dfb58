SELECT *, if(reason LIKE 'unknown%', 'pending', 'quarantined') AS outcome
FROM (
    SELECT feed, object_id, 'broken' AS reason FROM landed_rows
    WHERE feed IN ('orders', 'deliveries') GROUP BY ALL HAVING count(doc) = 0
    UNION ALL
    SELECT 'orders', order_key,
           CASE WHEN order_status IS NULL THEN 'no_status'
                WHEN order_ts IS NULL OR order_ts < '2022-01-01' OR order_ts >= '2099-12-31' THEN 'bad_date'
                WHEN user_key IS NULL OR restaurant_key IS NULL THEN 'no_reference'
                WHEN user_key NOT IN (SELECT user_key FROM dim_users) THEN 'unknown_user' ELSE 'unknown_restaurant' END
    FROM order_versions ANTI JOIN dim_orders USING (order_key) WHERE is_current
    UNION ALL
    SELECT 'deliveries', delivery_key,
           CASE WHEN length(delivery_key) > 24 THEN 'long_key' WHEN delivery_date IS NULL THEN 'bad_time'
                WHEN NOT has_address THEN 'bad_address' WHEN rate + order_sum + tip IS NULL THEN 'bad_measure'
                WHEN courier_key IS NULL OR order_key IS NULL THEN 'no_reference'
                WHEN courier_key NOT IN (SELECT courier_key FROM dim_couriers) THEN 'unknown_courier'
                ELSE 'unknown_order' END
    FROM delivery_versions ANTI JOIN fact_order_deliveries USING (delivery_key) WHERE is_current
)

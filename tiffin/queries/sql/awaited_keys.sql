SELECT entity, missing_key, count(*) AS waiting_rows, min(moment) AS earliest_ts, max(moment) AS latest_ts
FROM (
    SELECT replace(reason, 'unknown_', '') AS entity, if(entity = 'user', user_key, restaurant_key) AS missing_key,
           order_ts AS moment, order_key
    FROM unloaded_documents JOIN order_versions ON order_key = object_id
    WHERE feed = 'orders' AND outcome = 'pending' AND is_current
    UNION
    SELECT 'product', product_key, order_ts, order_key
    FROM current_order_items SEMI JOIN dim_orders USING (order_key) ANTI JOIN dim_products USING (product_key)
    WHERE is_closed AND product_key IS NOT NULL AND quantity * price IS NOT NULL
    UNION
    SELECT 'courier', courier_key, delivery_date, delivery_key
    FROM delivery_versions ANTI JOIN dim_couriers USING (courier_key)
    WHERE is_current AND length(delivery_key) <= 24 AND delivery_date NOTNULL AND has_address AND courier_key NOTNULL
    UNION
    SELECT 'order', order_key, delivery_date, delivery_key
    FROM unloaded_documents JOIN delivery_versions ON delivery_key = object_id
    WHERE reason = 'unknown_order' AND is_current
)
GROUP BY 1, 2

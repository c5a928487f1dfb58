SELECT DISTINCT relation_name, child_key, missing_key
FROM (
    SELECT 'order_user' AS relation_name, order_key AS child_key, user_key AS missing_key, 'users' AS target
    FROM order_versions WHERE is_current
    UNION ALL SELECT 'order_restaurant', order_key, restaurant_key, 'restaurants' FROM order_versions WHERE is_current
    UNION ALL SELECT 'order_product', order_key, product_key, 'products' FROM current_order_items
    UNION ALL SELECT 'delivery_order', delivery_key, order_key, 'orders' FROM delivery_versions WHERE is_current
    UNION ALL SELECT 'delivery_courier', delivery_key, courier_key, 'couriers' FROM delivery_versions WHERE is_current
    UNION ALL SELECT 'bonus_order', id::VARCHAR, order_key, 'orders' FROM bonus_transactions
    UNION ALL SELECT 'account_user', id::VARCHAR, order_user_id, 'users' FROM upserted_accounts
)
ANTI JOIN (
    SELECT feed AS target, object_id AS missing_key FROM document_versions
    UNION ALL SELECT 'products', unnest(doc ->> '$.menu[*]._id') FROM document_versions WHERE feed = 'restaurants'
) USING (target, missing_key)
WHERE missing_key IS NOT NULL

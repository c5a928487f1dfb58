SELECT *, count(*) AS occurrences
FROM (
    SELECT 'order_product' AS rule_name, order_key AS key_1, product_key AS key_2 FROM current_order_items
    UNION ALL SELECT 'menu_product', unnest(doc ->> '$.menu[*]._id'),
    '' FROM current_documents WHERE feed = 'restaurants'
    UNION ALL SELECT 'restaurant_version', object_id, strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f')
              FROM document_versions WHERE feed = 'restaurants'
    UNION ALL SELECT 'bonus_order', order_key, '' FROM bonus_transactions
    UNION ALL SELECT 'event_id', id::VARCHAR, '' FROM bonus_events
)
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL HAVING count(*) > 1

SELECT feed, row_id, rule_name, count(*)::INT AS violations
FROM (
    SELECT feed, row_id, rule_name, unnest(found) AS value
    FROM (
        SELECT feed, load_id AS row_id, unnest(['product_count', 'item_price']) AS rule_name,
               unnest([(doc -> '$.order_items[*].quantity'), (doc -> '$.order_items[*].price')]) AS found
        FROM document_versions WHERE feed = 'orders'
        UNION ALL
        SELECT feed, load_id, 'product_price',
               doc -> '$.menu[*].price' FROM document_versions WHERE feed = 'restaurants'
        UNION ALL
        SELECT feed, load_id, unnest(['rate', 'order_total_sum', 'tip_sum']),
               unnest([[(doc -> 'rate')], [(doc -> 'sum')], [(doc -> 'tip_sum')]])
        FROM document_versions WHERE feed = 'deliveries'
        UNION ALL
        SELECT 'events', id, unnest(['bonus_payment', 'bonus_grant']),
               unnest([(doc -> '$.product_payments[*].bonus_payment'), (doc -> '$.product_payments[*].bonus_grant')])
        FROM bonus_transactions
    )
)
WHERE as_number(value) < 0
GROUP BY ALL
UNION ALL
SELECT 'orders', load_id, 'order_year', 1 FROM order_versions WHERE year(order_ts) NOT BETWEEN 2022 AND 2499

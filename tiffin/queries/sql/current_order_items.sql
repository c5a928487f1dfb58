SELECT * EXCLUDE (doc, item), item ->> 'id' AS product_key, item ->> 'name' AS product_name,
       as_count(item -> 'quantity') AS quantity, as_amount(item -> 'price') AS price
FROM (
    SELECT *, unnest(doc -> '$.order_items[*]') AS item,
           generate_subscripts(doc -> '$.order_items[*]', 1)::INT AS item_position
    FROM order_versions WHERE is_current
)

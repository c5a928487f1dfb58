WITH states AS (
    SELECT *, lead(update_ts) OVER (PARTITION BY object_id ORDER BY update_ts) AS next_ts
    FROM (
        SELECT * FROM document_versions WHERE feed = 'restaurants' AND json_type(doc, '$.menu') = 'ARRAY'
        QUALIFY load_id = max(load_id) OVER (PARTITION BY object_id, update_ts)
    )
), items AS (
    SELECT object_id AS restaurant_key, update_ts, next_ts, item ->> '_id' AS product_key, item ->> 'name' AS name,
           as_amount(item -> 'price')::DECIMAL(14, 2) AS price
    FROM (SELECT *, unnest(doc -> '$.menu[*]') AS item, generate_subscripts(doc -> '$.menu[*]', 1) AS place FROM states)
    WHERE product_key IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY object_id, update_ts, product_key)
)
SELECT restaurant_key, changed_at, product_key,
       CASE WHEN o.update_ts IS NULL THEN 'added' WHEN n.update_ts IS NULL THEN 'removed'
            WHEN o.name IS DISTINCT FROM n.name THEN if(o.price IS DISTINCT FROM n.price, 'both', 'renamed')
            WHEN o.price IS DISTINCT FROM n.price THEN 'repriced' END AS change_type,
       o.name AS old_name, n.name AS new_name, o.price AS old_price, n.price AS new_price
FROM (SELECT *, next_ts AS changed_at FROM items WHERE next_ts IS NOT NULL) o
FULL JOIN (SELECT *, update_ts AS changed_at FROM items) n USING (restaurant_key, changed_at, product_key)
WHERE change_type IS NOT NULL

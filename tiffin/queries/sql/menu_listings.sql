-- The menu items that count, each compared with the product's listing before.
SELECT *,
       (restaurant_key, restaurant_active_from, product_name)
           IS DISTINCT FROM lag((restaurant_key, restaurant_active_from, product_name)) OVER w AS relisted,
       product_price IS DISTINCT FROM lag(product_price) OVER w AS repriced
FROM (
    SELECT item ->> '_id' AS product_key, update_ts, r.restaurant_key, r.active_from AS restaurant_active_from,
           item ->> 'name' AS product_name, as_amount(item -> 'price')::DECIMAL(14, 2) AS product_price
    FROM (
        SELECT *, unnest(doc -> '$.menu[*]') AS item, generate_subscripts(doc -> '$.menu[*]', 1) AS place
        FROM restaurant_saves
    ) m
    JOIN dim_restaurants r ON r.restaurant_key = m.restaurant_key AND update_ts >= active_from AND update_ts < active_to
    WHERE product_key IS NOT NULL AND product_name IS NOT NULL AND product_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_key, update_ts ORDER BY load_id DESC, place DESC) = 1
)
WINDOW w AS (PARTITION BY product_key ORDER BY update_ts)

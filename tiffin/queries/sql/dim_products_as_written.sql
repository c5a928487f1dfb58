SELECT product_key, if(version = 1, TIMESTAMP '2022-01-01', update_ts) AS active_from,
       lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER (PARTITION BY product_key ORDER BY update_ts) AS active_to,
       restaurant_key, restaurant_active_from, product_name, product_price, hidden_price_changes
FROM (
    SELECT *, count(*) FILTER (repriced AND NOT relisted) OVER (PARTITION BY product_key, version)
           AS hidden_price_changes
    FROM (SELECT *, sum(relisted::INT) OVER (PARTITION BY product_key ORDER BY update_ts) AS version FROM menu_listings)
)
WHERE relisted

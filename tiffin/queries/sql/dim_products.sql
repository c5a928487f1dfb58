SELECT product_key, if(row_number() OVER w = 1, TIMESTAMP '2022-01-01', update_ts) AS active_from,
       lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER w AS active_to,
       restaurant_key, restaurant_active_from, product_name, product_price
FROM menu_listings
WHERE relisted OR repriced
WINDOW w AS (PARTITION BY product_key ORDER BY update_ts)

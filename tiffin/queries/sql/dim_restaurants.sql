SELECT restaurant_key, if(row_number() OVER w = 1, TIMESTAMP '2022-01-01', update_ts) AS active_from,
       lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER w AS active_to, restaurant_name
FROM (
    SELECT * FROM restaurant_saves
    QUALIFY restaurant_name IS DISTINCT FROM lag(restaurant_name) OVER (PARTITION BY restaurant_key ORDER BY update_ts)
)
WINDOW w AS (PARTITION BY restaurant_key ORDER BY update_ts)

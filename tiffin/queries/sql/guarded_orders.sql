SELECT order_key, user_key, restaurant_key, order_ts, order_status, latest_status,
       order_status != latest_status AS status_outdated
FROM (
    SELECT *, arg_max(order_status, (update_ts, load_id)) OVER (PARTITION BY order_key) AS latest_status
    FROM order_versions
    WHERE user_key IS NOT NULL AND restaurant_key IS NOT NULL AND order_ts IS NOT NULL AND order_status IS NOT NULL
    QUALIFY (user_key, restaurant_key, order_ts)
        IS DISTINCT FROM lag((user_key, restaurant_key, order_ts))
            OVER (PARTITION BY order_key ORDER BY update_ts, load_id)
)
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, load_id DESC) = 1

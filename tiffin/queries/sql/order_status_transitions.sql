SELECT date_trunc('month', started)::DATE AS month, from_status, order_status AS to_status, count(*) AS transitions,
       count(DISTINCT order_key) AS orders_count,
       (((200 * sum(seconds) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(24, 2) AS mean_seconds,
       max(seconds) AS max_seconds
FROM (
    SELECT *, lag(order_status) OVER w AS from_status, date_diff('second', lag(started) OVER w, started) AS seconds
    FROM (
        SELECT *, date_trunc('second', update_ts) AS started FROM order_versions WHERE order_status IS NOT NULL
        QUALIFY order_status IS DISTINCT FROM lag(order_status)
            OVER (PARTITION BY order_key ORDER BY update_ts, load_id)
    )
    WINDOW w AS (PARTITION BY order_key ORDER BY update_ts, load_id)
)
WHERE from_status IS NOT NULL
GROUP BY 1, 2, 3

WITH changes AS (
    SELECT order_key, update_ts, order_status, if(loaded_at < '2023-03-01', 1, 2) AS opened_in_batch
    FROM order_versions WHERE update_ts > '2022-01-01' AND update_ts < '2099-12-31'
    QUALIFY load_id = max(load_id) OVER (PARTITION BY order_key, update_ts, opened_in_batch)
), first_openings AS (
    SELECT * FROM changes WHERE opened_in_batch = 1
    QUALIFY [order_status] IS DISTINCT FROM lag([order_status]) OVER (PARTITION BY order_key ORDER BY update_ts)
), openings AS (
    SELECT * FROM (
        SELECT * FROM first_openings
        UNION ALL
        SELECT c.* FROM changes c ANTI JOIN first_openings f ON f.order_key = c.order_key AND f.update_ts >= c.update_ts
        WHERE c.opened_in_batch = 2
    )
    QUALIFY [order_status] IS DISTINCT FROM lag([order_status]) OVER (PARTITION BY order_key ORDER BY update_ts)
)
SELECT order_key, if(row_number() OVER w = 1, TIMESTAMP '2022-01-01', update_ts) AS active_from,
       lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER w AS active_to, order_status, opened_in_batch
FROM openings
WINDOW w AS (PARTITION BY order_key ORDER BY update_ts)

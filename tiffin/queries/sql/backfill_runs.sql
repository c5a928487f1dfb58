WITH RECURSIVE backlog AS (
    SELECT order_key, update_ts FROM order_versions WHERE update_ts > '2022-01-01'
), runs(run_number, cursor_before, cursor_after) AS (
    SELECT 0, NULL::TIMESTAMP, TIMESTAMP '2022-01-01'
    UNION ALL
    SELECT run_number + 1, cursor_after, max(update_ts)
    FROM (
        SELECT run_number, cursor_after, min(update_ts) AS upcoming
        FROM runs JOIN backlog ON update_ts > cursor_after GROUP BY 1, 2
    )
    JOIN backlog ON update_ts < upcoming + INTERVAL 30 DAYS
    GROUP BY 1, 2
)
SELECT runs.*, count(*) FILTER (update_ts >= cursor_before) AS rows_read, count(DISTINCT order_key) AS staged_orders
FROM runs JOIN backlog ON update_ts <= cursor_after
GROUP BY ALL

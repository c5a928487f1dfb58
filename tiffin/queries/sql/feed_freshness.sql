SELECT feed, loaded_at::DATE AS load_date, count(*) AS arrivals, sum(copies - 1)::BIGINT AS extra_copies,
       count(*) FILTER (delay > 3600) AS late_rows, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_s,
       max(delay) AS max_delay_s, count(DISTINCT loaded_at) AS runs
FROM (
    SELECT feed, load_id, loaded_at,
           date_diff('second', date_trunc('second', update_ts), date_trunc('second', loaded_at)) AS delay,
           count(*) AS copies
    FROM (
        SELECT 'orders' AS feed, load_id, update_ts, loaded_at FROM order_docs
        UNION ALL SELECT 'users', load_id, update_ts, loaded_at FROM user_docs
        UNION ALL SELECT 'restaurants', load_id, update_ts, loaded_at FROM restaurant_docs
        UNION ALL SELECT 'deliveries', load_id, update_ts, loaded_at FROM delivery_docs
        UNION ALL SELECT 'couriers', load_id, update_ts, loaded_at FROM courier_docs
        UNION ALL SELECT 'events', id, event_ts, loaded_at FROM bonus_events
    )
    GROUP BY ALL
)
GROUP BY 1, 2

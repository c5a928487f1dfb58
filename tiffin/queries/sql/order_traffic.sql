SELECT restaurant_id, time_bucket(INTERVAL 15 MINUTES, update_ts) AS window_start, count(*) AS changes,
       count(DISTINCT object_id) AS orders_count, count(*) FILTER (doc IS NULL) AS broken_rows,
       count(*) FILTER (loaded_at > update_ts + INTERVAL 1 HOUR) AS late_rows
FROM landed_rows JOIN (SELECT DISTINCT load_id, restaurant_id FROM order_docs) USING (load_id)
WHERE feed = 'orders' AND restaurant_id IS NOT NULL
GROUP BY 1, 2

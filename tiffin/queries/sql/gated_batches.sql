SELECT *, CASE WHEN sum(bad_rows) OVER (ORDER BY loaded_at) = 0 THEN 'loaded'
               WHEN sum(bad_rows) OVER (ORDER BY loaded_at) = bad_rows THEN 'failed' ELSE 'blocked' END AS outcome,
       if(outcome = 'loaded', batch_rows, 0) AS stored_rows
FROM (
    SELECT r.loaded_at, count(*) AS batch_rows, count(*) FILTER (good.load_id IS NULL) AS bad_rows,
           min(r.load_id) FILTER (good.load_id IS NULL) AS first_bad_load_id
    FROM landed_rows r
    LEFT JOIN (
        SELECT load_id FROM delivery_versions
        WHERE delivery_date IS NOT NULL AND has_address AND rate + order_sum + tip IS NOT NULL
    ) good ON good.load_id = r.load_id
    WHERE feed = 'deliveries' GROUP BY ALL
)

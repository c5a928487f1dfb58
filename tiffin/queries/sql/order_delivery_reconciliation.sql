SELECT order_key, if(is_closed, coalesce(ordered, 0), NULL)::DECIMAL(24, 2) AS items_total,
       coalesce(documents, 0) AS deliveries, delivered_sum,
       CASE WHEN is_closed IS NULL THEN 'unknown_order' WHEN NOT is_closed THEN 'not_closed'
            WHEN deliveries = 0 THEN 'undelivered' WHEN deliveries > 1 THEN 'several_deliveries'
            WHEN delivered_sum = items_total THEN 'ok' ELSE 'sum_differs' END AS finding
FROM (SELECT * FROM order_versions WHERE is_current)
LEFT JOIN (SELECT order_key, sum(quantity * price) AS ordered FROM current_order_items GROUP BY ALL) USING (order_key)
FULL JOIN (
    SELECT order_key, count(*) AS documents, sum(order_sum)::DECIMAL(24, 2) AS delivered_sum
    FROM delivery_versions WHERE is_current AND order_key IS NOT NULL GROUP BY ALL
) USING (order_key)
WHERE is_closed OR documents > 0

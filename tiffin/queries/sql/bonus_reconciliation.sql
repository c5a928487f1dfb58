SELECT order_key, product_key, bonus_payment, bonus_grant, line_total,
       CASE WHEN is_closed IS NULL THEN 'unknown_order' WHEN NOT is_closed THEN 'not_closed'
            WHEN line_total IS NULL THEN 'not_in_order' WHEN bonus_payment > line_total THEN 'overpaid' END AS finding
FROM (
    SELECT order_key, product_key, coalesce(sum(spent), 0)::DECIMAL(24, 2) AS bonus_payment,
           coalesce(sum(earned), 0)::DECIMAL(24, 2) AS bonus_grant
    FROM bonus_entries WHERE is_current AND product_key IS NOT NULL GROUP BY ALL
)
LEFT JOIN (SELECT * FROM order_versions WHERE is_current) USING (order_key)
LEFT JOIN (
    SELECT order_key, product_key, sum(quantity * price)::DECIMAL(24, 2) AS line_total
    FROM current_order_items WHERE is_closed GROUP BY ALL
) USING (order_key, product_key)
WHERE finding IS NOT NULL

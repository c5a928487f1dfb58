SELECT * FROM (
    SELECT order_key, product_key, active_from AS product_active_from, try_cast(units AS INT) AS product_count,
           price::DECIMAL(14, 2) AS product_price, try_cast(product_count * price AS DECIMAL(14, 2)) AS total_sum,
           try_cast(coalesce(spent, 0) AS DECIMAL(14, 2)) AS bonus_payment,
           try_cast(coalesce(earned, 0) AS DECIMAL(14, 2)) AS bonus_grant
    FROM (
        SELECT order_key, i.product_key, active_from, sum(quantity) AS units, min(price) AS price
        FROM current_order_items i
        SEMI JOIN dim_orders USING (order_key)
        JOIN dim_products p ON p.product_key = i.product_key AND order_ts >= active_from AND order_ts < active_to
        WHERE is_closed AND quantity IS NOT NULL AND price IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT price) = 1
    )
    LEFT JOIN (
        SELECT order_key, product_key, sum(spent) AS spent, sum(earned) AS earned
        FROM bonus_entries WHERE is_current GROUP BY ALL
    ) USING (order_key, product_key)
)
WHERE COLUMNS(*) IS NOT NULL

SELECT restaurant_key, restaurant_versions, coalesce(product_versions, 0) AS product_versions,
       coalesce(open_products, 0) AS open_products, coalesce(orders_count, 0) AS orders_count,
       coalesce(sales_lines, 0) AS sales_lines, coalesce(sold, 0)::DECIMAL(24, 2) AS total_sum,
       coalesce(spent, 0)::DECIMAL(24, 2) AS bonus_payment
FROM (SELECT restaurant_key, count(*) AS restaurant_versions FROM dim_restaurants GROUP BY ALL)
LEFT JOIN (
    SELECT restaurant_key, count(*) AS product_versions, count(*) FILTER (active_to = '2099-12-31') AS open_products
    FROM dim_products GROUP BY ALL
) USING (restaurant_key)
LEFT JOIN (
    SELECT restaurant_key, count(DISTINCT order_key) AS orders_count, count(product_key) AS sales_lines,
           sum(total_sum) AS sold, sum(bonus_payment) AS spent
    FROM dim_orders LEFT JOIN fact_product_sales USING (order_key) GROUP BY ALL
) USING (restaurant_key)

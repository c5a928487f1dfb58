SELECT restaurant_key, month,
       (row_number() OVER (PARTITION BY restaurant_key, month ORDER BY revenue DESC, product_key))::INT AS sales_rank,
       product_key, revenue, units, orders_count,
       (((20000 * cents + all_cents) // nullif(2 * all_cents, 0))::INT * 0.0001)::DECIMAL(5, 4) AS revenue_share
FROM (
    SELECT restaurant_key, date_trunc('month', order_ts)::DATE AS month, product_key,
           sum(total_sum)::DECIMAL(24, 2) AS revenue, sum(product_count)::BIGINT AS units, count(*) AS orders_count,
           (revenue * 100)::HUGEINT AS cents, sum(cents) OVER (PARTITION BY restaurant_key, month) AS all_cents
    FROM fact_product_sales JOIN dim_orders USING (order_key) GROUP BY 1, 2, 3
)
QUALIFY sales_rank <= 5

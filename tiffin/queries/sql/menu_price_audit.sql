SELECT p.product_key, active_from, p.product_price AS menu_price, count(*) AS sales_lines,
       sum(product_count)::BIGINT AS units,
       count(*) FILTER (s.product_price < p.product_price) AS lines_below_menu,
       count(*) FILTER (s.product_price > p.product_price) AS lines_above_menu,
       sum(product_count * (s.product_price - p.product_price)::DECIMAL(24, 2))::DECIMAL(24, 2) AS price_gap_sum
FROM fact_product_sales s JOIN dim_products p ON p.product_key = s.product_key AND active_from = product_active_from
GROUP BY 1, 2, 3

SELECT order_key, s.product_key, date_trunc('month', order_ts)::DATE AS month, order_ts, user_key, user_login,
       o.restaurant_key, r.restaurant_name, r_now.restaurant_name AS current_restaurant_name,
       p.product_name, p_now.product_name AS current_product_name, product_count, total_sum, bonus_payment, bonus_grant
FROM fact_product_sales s
JOIN dim_orders o USING (order_key)
JOIN dim_users USING (user_key)
JOIN dim_restaurants r ON r.restaurant_key = o.restaurant_key AND r.active_from = o.restaurant_active_from
JOIN dim_restaurants r_now ON r_now.restaurant_key = o.restaurant_key AND r_now.active_to = '2099-12-31'
JOIN dim_products p ON p.product_key = s.product_key AND p.active_from = product_active_from
JOIN dim_products p_now ON p_now.product_key = s.product_key AND p_now.active_to = '2099-12-31'

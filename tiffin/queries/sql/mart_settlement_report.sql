SELECT o.restaurant_key, restaurant_active_from, order_ts::DATE AS settlement_date, restaurant_name,
       count(DISTINCT s.order_key)::INT AS orders_count,
       coalesce(sum(total_sum), 0)::DECIMAL(14, 2) AS orders_total_sum,
       coalesce(sum(bonus_payment), 0)::DECIMAL(14, 2) AS orders_bonus_payment_sum,
       coalesce(sum(bonus_grant), 0)::DECIMAL(14, 2) AS orders_bonus_granted_sum,
       (orders_total_sum * 0.25)::DECIMAL(14, 2) AS order_processing_fee,
       greatest(orders_total_sum * 0.75 - orders_bonus_payment_sum, 0)::DECIMAL(14, 2) AS restaurant_reward_sum
FROM dim_orders o
JOIN dim_restaurants r ON (r.restaurant_key, r.active_from) = (o.restaurant_key, restaurant_active_from)
LEFT JOIN fact_product_sales s ON s.order_key = o.order_key
WHERE order_status = 'CLOSED'
GROUP BY 1, 2, 3, 4

SELECT total_level, if(total_level LIKE 'restaurant%', s.restaurant_key, '') AS restaurant_key,
       if(total_level LIKE '%month', strftime(settlement_date, '%Y-%m'), '') AS month_text,
       count(DISTINCT s.restaurant_key) AS restaurants, count(DISTINCT settlement_date) AS active_days,
       sum(orders_count)::BIGINT AS orders_count, sum(orders_total_sum)::DECIMAL(24, 2) AS orders_total_sum,
       sum(orders_bonus_payment_sum)::DECIMAL(24, 2) AS orders_bonus_payment_sum,
       sum(order_processing_fee)::DECIMAL(24, 2) AS order_processing_fee,
       sum(restaurant_reward_sum)::DECIMAL(24, 2) AS restaurant_reward_sum
FROM (SELECT *, unnest(['restaurant_month', 'restaurant', 'month', 'all']) AS total_level FROM mart_settlement_report) s
GROUP BY 1, 2, 3

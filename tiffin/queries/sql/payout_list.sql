SELECT payee_type, payee_key, date_trunc('month', day)::DATE AS month, sum(orders_count)::BIGINT AS orders_count,
       sum(orders_total_sum)::DECIMAL(24, 2) AS orders_total_sum, sum(order_processing_fee)::DECIMAL(24, 2) AS fee_sum,
       sum(reward)::DECIMAL(24, 2) AS reward_sum
FROM payout_rows
GROUP BY ALL

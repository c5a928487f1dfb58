SELECT if(payee_type = 'courier', 'ledger', 'settlement') AS mart, date_trunc('month', day)::DATE AS month,
       count(*) AS mart_rows, sum(orders_count)::BIGINT AS orders_count,
       sum(orders_total_sum)::DECIMAL(24, 2) AS orders_total_sum, sum(order_processing_fee)::DECIMAL(24, 2) AS fee_sum,
       sum(reward)::DECIMAL(24, 2) AS reward_sum, max(max(day)) OVER (PARTITION BY payee_type) AS last_ts
FROM payout_rows
GROUP BY payee_type, month

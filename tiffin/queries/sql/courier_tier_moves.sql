SELECT l.month, coalesce(b.pay_percent, 0) AS from_percent, l.pay_percent AS to_percent, count(*) AS couriers,
       sum(l.courier_reward_sum)::DECIMAL(24, 2) AS reward_sum,
       sum(l.courier_reward_sum - coalesce(b.courier_reward_sum, 0))::DECIMAL(24, 2) AS reward_change_sum
FROM tiered_ledger l LEFT JOIN tiered_ledger b ON b.courier_key = l.courier_key AND b.month + INTERVAL 1 MONTH = l.month
GROUP BY 1, 2, 3

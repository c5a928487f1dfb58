SELECT l.* REPLACE (earned::DECIMAL(14, 2) AS courier_order_sum, reward AS courier_reward_sum),
       l.courier_reward_sum AS intended_reward_sum, (reward - l.courier_reward_sum)::DECIMAL(14, 2) AS overpaid_sum
FROM mart_courier_ledger l
JOIN (
    SELECT courier_key, month,
           sum(greatest(order_total_sum * own.share, own.minimum)) AS earned,
           (earned + sum(tip_sum * 0.95))::DECIMAL(14, 2) AS reward
    FROM (
        SELECT *, if(pay_percent = 5, {share: 0.05, minimum: 100},
                     if(rate <= 4, {share: 0.07, minimum: 150}, {share: 0.10, minimum: 200})) AS own
        FROM priced_deliveries
    )
    GROUP BY 1, 2
) p ON p.courier_key = l.courier_key AND month = make_date(settlement_year, settlement_month, 1)

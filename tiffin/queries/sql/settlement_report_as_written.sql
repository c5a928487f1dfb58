SELECT * EXCLUDE (swapped) REPLACE (orders_bonus_granted_sum AS orders_bonus_payment_sum,
           s.orders_bonus_payment_sum AS orders_bonus_granted_sum, swapped AS restaurant_reward_sum),
       s.restaurant_reward_sum AS intended_reward_sum,
       (swapped - s.restaurant_reward_sum)::DECIMAL(14, 2) AS overpaid_sum
FROM (
    SELECT *, greatest(orders_total_sum * 0.75 - orders_bonus_granted_sum, 0)::DECIMAL(14, 2) AS swapped
    FROM mart_settlement_report
) s

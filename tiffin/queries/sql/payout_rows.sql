SELECT 'restaurant' AS payee_type, restaurant_key AS payee_key, settlement_date AS day,
       orders_count, orders_total_sum, order_processing_fee, restaurant_reward_sum AS reward
FROM mart_settlement_report
UNION ALL
SELECT 'courier', courier_key, make_date(settlement_year, settlement_month, 1),
       orders_count, orders_total_sum, order_processing_fee, courier_reward_sum
FROM mart_courier_ledger

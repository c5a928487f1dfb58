SELECT courier_key, year(month)::SMALLINT AS settlement_year, month(month)::SMALLINT AS settlement_month,
       concat_ws(' ', c.courier_surname, c.courier_name) AS courier_name,
       count(*)::INT AS orders_count,
       sum(order_total_sum)::DECIMAL(14, 2) AS orders_total_sum,
       (((200 * sum(rate) + count(*)) // (2 * count(*)))::INT * 0.01)::DECIMAL(4, 2) AS rate_avg,
       (orders_total_sum * 0.25)::DECIMAL(14, 2) AS order_processing_fee,
       sum(pay)::DECIMAL(14, 2) AS courier_order_sum,
       sum(tip_sum)::DECIMAL(14, 2) AS courier_tips_sum,
       sum(pay + tip_sum * 0.95)::DECIMAL(14, 2) AS courier_reward_sum
FROM priced_deliveries JOIN dim_couriers c USING (courier_key)
GROUP BY 1, 2, 3, 4

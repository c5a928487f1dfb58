SELECT delivery_key, courier_key, month, order_total_sum, pay_percent, minimum_pay, pay::DECIMAL(24, 4) AS delivery_pay,
       minimum_pay > share AS minimum_applied, (tip_sum * 0.95)::DECIMAL(24, 4) AS tip_pay,
       (sum(delivery_pay + tip_pay) OVER (PARTITION BY courier_key, month ORDER BY delivery_date,
       delivery_key))::DECIMAL(24, 4)
           AS running_pay
FROM priced_deliveries

-- Delivery facts with the tier of their courier's month.
SELECT *,
       CASE WHEN tenths >= 49 * facts THEN 10 WHEN tenths >= 45 * facts THEN 8 WHEN tenths >= 40 * facts THEN 7
           ELSE 5 END
           AS pay_percent,
       MAP {5: 100, 7: 150, 8: 175, 10: 200}[pay_percent] AS minimum_pay,
       order_total_sum::DECIMAL(20, 2) * pay_percent * 0.01 AS share,
       greatest(share, minimum_pay) AS pay
FROM (
    SELECT f.*, courier_key, date_trunc('month', f.delivery_date)::DATE AS month,
           10 * sum(rate) OVER (PARTITION BY courier_key, month) AS tenths,
           count(*) OVER (PARTITION BY courier_key, month) AS facts
    FROM fact_order_deliveries f JOIN dim_deliveries USING (delivery_key)
    WHERE year(f.delivery_date) BETWEEN 2022 AND 2499
)

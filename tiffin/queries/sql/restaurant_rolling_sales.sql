SELECT *, (sum(day_sales) OVER (w RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(24, 2) AS sales_7d,
       (sum(day_sales) OVER (w RANGE INTERVAL 13 DAYS PRECEDING) - sales_7d)::DECIMAL(24, 2) AS sales_prior_7d,
       (sum(day_reward) OVER (PARTITION BY restaurant_key,
       date_trunc('month', sales_date) ORDER BY sales_date))::DECIMAL(24, 2)
           AS reward_month_to_date
FROM (
    SELECT restaurant_key, settlement_date AS sales_date,
           coalesce(sum(orders_total_sum), 0)::DECIMAL(24, 2) AS day_sales,
           coalesce(sum(restaurant_reward_sum), 0)::DECIMAL(24, 2) AS day_reward
    FROM (
        SELECT restaurant_key,
               unnest(generate_series(min(s.settlement_date), max(s.settlement_date), INTERVAL 1 DAY))::DATE
                   AS settlement_date
        FROM mart_settlement_report s GROUP BY restaurant_key
    )
    LEFT JOIN mart_settlement_report USING (restaurant_key, settlement_date)
    GROUP BY 1, 2
)
WINDOW w AS (PARTITION BY restaurant_key ORDER BY sales_date)

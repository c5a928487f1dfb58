SELECT restaurant_key, month, coalesce(sales, 0)::DECIMAL(24, 2) AS sales_sum,
       coalesce(fees, 0)::DECIMAL(24, 2) AS fee_sum,
       coalesce(carried, 0) AS deliveries, coalesce(cost, 0)::DECIMAL(24, 2) AS courier_cost,
       (fee_sum - courier_cost)::DECIMAL(24, 2) AS margin
FROM (
    SELECT payee_key AS restaurant_key, month, orders_total_sum AS sales, fee_sum AS fees
    FROM payout_list WHERE payee_type = 'restaurant'
)
FULL JOIN (
    SELECT restaurant_key, date_trunc('month', order_ts)::DATE AS month, count(*) AS carried, sum(pay) AS cost
    FROM priced_deliveries JOIN dim_orders USING (order_key) GROUP BY 1, 2
) USING (restaurant_key, month)

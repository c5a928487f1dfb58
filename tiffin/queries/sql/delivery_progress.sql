SELECT month, deliveries, loaded, waiting, coalesce(reward, 0)::DECIMAL(24, 2) AS courier_reward_sum
FROM (
    SELECT date_trunc('month', v.delivery_date)::DATE AS month, count(*) AS deliveries, count(f.order_key) AS loaded,
           count(*) FILTER (f.order_key IS NULL AND v.order_key IS NOT NULL
               AND v.rate + order_sum + tip IS NOT NULL) AS waiting
    FROM delivery_versions v
    SEMI JOIN dim_deliveries USING (delivery_key)
    LEFT JOIN fact_order_deliveries f USING (delivery_key)
    WHERE is_current GROUP BY ALL
)
LEFT JOIN (SELECT month, sum(courier_reward_sum) AS reward FROM tiered_ledger GROUP BY ALL) USING (month)

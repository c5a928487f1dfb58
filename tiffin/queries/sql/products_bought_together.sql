WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_key, product_key) AS baskets,
           count(DISTINCT order_key) OVER (PARTITION BY restaurant_key) AS baskets_all
    FROM closed_purchases WHERE restaurant_key IS NOT NULL
)
SELECT a.restaurant_key, a.product_key AS product_a, b.product_key AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b, a.baskets_all,
       count(*) * a.baskets_all / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.order_key = b.order_key AND a.product_key < b.product_key
GROUP BY 1, 2, 3, 5, 6, 7 HAVING count(*) >= 3

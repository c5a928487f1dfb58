WITH ranks AS (SELECT * FROM staged_bonus_rows WHERE feed = 'ranks')
SELECT a.*, r.id AS rank_id, rank_name, bonus_percent,
       ((SELECT min(min_payment_threshold) FROM ranks
           WHERE min_payment_threshold > spent_sum) - spent_sum)::DECIMAL(19, 5)
           AS to_next_rank
FROM (
    SELECT id AS account_id, order_user_id AS user_key, coalesce(sum(total_sum), 0)::DECIMAL(24, 2) AS spent_sum
    FROM staged_bonus_rows
    LEFT JOIN dim_orders o ON o.user_key = order_user_id
    LEFT JOIN fact_product_sales USING (order_key)
    WHERE feed = 'users' GROUP BY 1, 2
) a
LEFT JOIN ranks r ON r.min_payment_threshold <= spent_sum
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY r.min_payment_threshold DESC, r.id DESC) = 1

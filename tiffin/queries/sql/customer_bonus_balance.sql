SELECT *, (sum(earned - spent) OVER (PARTITION BY user_key ORDER BY order_ts, order_key))::DECIMAL(24, 2) AS balance,
       spent > 0 AND spent > balance - earned + spent AS overdrawn
FROM (
    SELECT o.order_key, user_key, order_ts, coalesce(sum(earned), 0)::DECIMAL(24, 2) AS earned,
           coalesce(sum(spent), 0)::DECIMAL(24, 2) AS spent
    FROM order_versions o
    JOIN bonus_transactions t ON t.order_key = o.order_key AND t.is_current
    LEFT JOIN bonus_entries USING (id)
    WHERE is_closed AND user_key IS NOT NULL GROUP BY 1, 2, 3
)

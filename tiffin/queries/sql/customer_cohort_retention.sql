SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_later,
       count(DISTINCT user_key) AS active_users,
       count(*) AS orders_count, first(active_users) OVER (PARTITION BY cohort_month ORDER BY months_later)
           AS cohort_users,
       ((20000 * active_users + cohort_users) // (2 * cohort_users) * 0.0001)::DECIMAL(5, 4) AS retention
FROM (
    SELECT user_key, date_trunc('month', order_ts)::DATE AS month,
           min(month) OVER (PARTITION BY user_key) AS cohort_month
    FROM order_versions WHERE is_closed AND user_key IS NOT NULL
)
GROUP BY 1, 2

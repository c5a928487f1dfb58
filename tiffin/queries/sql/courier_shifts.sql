SELECT courier_key, min(delivery_date) AS shift_start, max(delivery_date) AS shift_end, shift_number,
       count(*) AS deliveries, coalesce(sum(tip), 0)::DECIMAL(24, 2) AS tips_sum
FROM (
    SELECT *, (1 + count(*) FILTER (gap > 7200) OVER (PARTITION BY courier_key ORDER BY delivery_date))::INT
           AS shift_number
    FROM (
        SELECT *, date_diff('second', lag(delivery_date) OVER (PARTITION BY courier_key ORDER BY delivery_date),
               delivery_date)
                      AS gap
        FROM delivery_versions WHERE is_current AND courier_key IS NOT NULL AND delivery_date IS NOT NULL
    )
)
GROUP BY courier_key, shift_number

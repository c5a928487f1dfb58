SELECT delivery_key, order_key, arg_max(delivery_date, place) AS delivery_date, arg_max(rate, place) AS rate,
       arg_min(order_sum, place)::DECIMAL(14, 2) AS order_total_sum, arg_max(tip_cents, place) AS tip_sum,
       count(*) FILTER (place > 1 AND differs) AS updates, arg_max(order_sum, place)::DECIMAL(14, 2) AS latest_sum
FROM (
    SELECT *, tip::DECIMAL(14, 2) AS tip_cents, row_number() OVER w AS place,
           (delivery_date, rate, tip_cents) IS DISTINCT FROM lag((delivery_date, rate, tip_cents)) OVER w AS differs
    FROM delivery_versions
    WHERE order_key IS NOT NULL AND delivery_date IS NOT NULL AND rate + order_sum + tip IS NOT NULL
    WINDOW w AS (PARTITION BY delivery_key, order_key ORDER BY update_ts, load_id)
)
GROUP BY delivery_key, order_key

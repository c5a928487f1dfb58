SELECT isodow(order_ts)::INT AS order_weekday, hour(order_ts)::INT AS order_hour, count(*) AS trips,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds,
       count(*) FILTER (seconds > 3600) AS over_an_hour,
       (((200 * sum(rate) + count(nullif(rate, 0))) // nullif(2 * count(nullif(rate, 0)), 0))::INT * 0.01)::DECIMAL(7,
       2)
           AS rate_avg
FROM timed_trips
WHERE seconds >= 0
GROUP BY 1, 2

SELECT month, pay_percent, count(DISTINCT courier_key) AS couriers, count(*) AS deliveries,
       count(*) FILTER (minimum_pay > share) AS at_minimum, sum(pay)::DECIMAL(24, 2) AS pay_sum,
       sum(greatest(minimum_pay - share, 0))::DECIMAL(24, 2) AS top_up_sum
FROM priced_deliveries
GROUP BY 1, 2

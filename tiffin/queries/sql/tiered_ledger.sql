SELECT l.*, t.month, t.pay_percent
FROM mart_courier_ledger l
JOIN (SELECT DISTINCT courier_key, month, pay_percent FROM priced_deliveries) t
    ON t.courier_key = l.courier_key AND t.month = make_date(settlement_year, settlement_month, 1)

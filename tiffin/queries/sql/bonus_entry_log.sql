SELECT id AS event_id, entry_position, event_ts, order_key, product_key,
       spent::DECIMAL(14, 2) AS bonus_payment, earned::DECIMAL(14, 2) AS bonus_grant
FROM bonus_entries

SELECT id, event_ts, order_key, is_current, entry_position, entry ->> 'product_id' AS product_key,
       as_amount(entry -> 'bonus_payment') AS spent, as_amount(entry -> 'bonus_grant') AS earned
FROM (
    SELECT *, unnest(doc -> '$.product_payments[*]') AS entry,
           generate_subscripts(doc -> '$.product_payments[*]', 1)::INT AS entry_position
    FROM bonus_transactions
)

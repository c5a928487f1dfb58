SELECT order_key, item_position, user_key, restaurant_key, order_status, order_ts, product_key, product_name, quantity,
       i.price::DECIMAL(14, 2) AS price, (quantity * i.price)::DECIMAL(24, 2) AS line_total
FROM current_order_items i

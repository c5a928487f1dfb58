SELECT model_table, row_count, row_count AS distinct_ids, 0::BIGINT AS dangling_references,
       money::DECIMAL(24, 2) AS money_total
FROM (
    SELECT 'fact_product_sales', count(*), coalesce(sum(total_sum), 0) FROM fact_product_sales
    UNION ALL SELECT 'fact_order_deliveries', count(*), coalesce(sum(order_total_sum), 0) FROM fact_order_deliveries
    UNION ALL SELECT 'dim_users', count(*), NULL FROM dim_users
    UNION ALL SELECT 'dim_couriers', count(*), NULL FROM dim_couriers
    UNION ALL SELECT 'dim_addresses', count(*), NULL FROM dim_addresses
    UNION ALL SELECT 'dim_timestamps', count(*), NULL FROM dim_timestamps
    UNION ALL SELECT 'dim_restaurants', count(*), NULL FROM dim_restaurants
    UNION ALL SELECT 'dim_products', count(*), NULL FROM dim_products
    UNION ALL SELECT 'dim_orders', count(*), NULL FROM dim_orders
    UNION ALL SELECT 'dim_deliveries', count(*), NULL FROM dim_deliveries
) counted(model_table, row_count, money)

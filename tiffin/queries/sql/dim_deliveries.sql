SELECT delivery_key, courier_key, street_name, house_num, flat_num, delivery_date
FROM delivery_versions JOIN dim_couriers USING (courier_key)
WHERE is_current AND length(delivery_key) <= 24 AND delivery_date IS NOT NULL AND has_address

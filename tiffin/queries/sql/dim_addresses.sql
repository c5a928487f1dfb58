SELECT DISTINCT street_name, house_num, flat_num FROM delivery_versions WHERE has_address

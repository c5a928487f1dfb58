SELECT item ->> '_id' AS product_key, item ->> 'name' AS product_name, object_id AS restaurant_key,
       if(loaded_at < '2023-03-01', 1, 2) AS first_load
FROM (
    SELECT *, unnest(doc -> '$.menu[*]') AS item, generate_subscripts(doc -> '$.menu[*]', 1) AS place
    FROM document_versions WHERE feed = 'restaurants'
)
WHERE product_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY first_load, load_id, place) = 1

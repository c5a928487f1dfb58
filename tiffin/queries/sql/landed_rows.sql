-- The five document feeds, repeated rows once. doc is null where the text is broken.
SELECT DISTINCT feed, load_id, object_id, object_value, update_ts, loaded_at,
       CASE WHEN json_valid(object_value) AND regexp_matches(object_value, '^\s*[{]') THEN object_value::JSON END AS doc
FROM (
    SELECT 'orders' AS feed, * EXCLUDE (restaurant_id) FROM order_docs
    UNION ALL BY NAME SELECT 'users' AS feed, * FROM user_docs
    UNION ALL BY NAME SELECT 'restaurants' AS feed, * FROM restaurant_docs
    UNION ALL BY NAME SELECT 'deliveries' AS feed, * FROM delivery_docs
    UNION ALL BY NAME SELECT 'couriers' AS feed, * FROM courier_docs
)

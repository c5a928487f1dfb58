SELECT feed, load_id, 'object_value' AS field_name, object_id, 'broken' AS problem FROM landed_rows WHERE doc IS NULL
UNION ALL
SELECT feed, load_id, field_name, object_id,
       CASE WHEN (found ->> '$') IS NULL THEN 'missing'
            WHEN kind = 'time' AND as_time(found) IS NULL OR kind = 'whole' AND as_whole(found) IS NULL
                OR kind = 'number' AND as_number(found) IS NULL THEN 'wrong_type'
            WHEN length(found ->> '$') > longest OR kind = 'whole' AND as_whole(found) NOT BETWEEN -32768 AND 32767
                OR kind = 'number' AND abs(as_number(found)) > 999999999999.99 THEN 'too_large' END AS problem
FROM (
    SELECT *, json_extract(doc, '$.' || field_name) AS found
    FROM document_versions
    JOIN (VALUES
        ('users', 'name', 'text', NULL), ('users', 'login', 'text', NULL), ('restaurants', 'name', 'text', 50),
        ('couriers', '_id', 'text', 24), ('couriers', 'name', 'text', NULL),
        ('orders', 'user.id', 'text', NULL), ('orders', 'restaurant.id', 'text', NULL),
        ('orders', 'final_status', 'text', NULL), ('orders', 'date', 'time', NULL),
        ('deliveries', 'delivery_id', 'text', 24), ('deliveries', 'order_id', 'text', NULL),
        ('deliveries', 'courier_id', 'text', NULL), ('deliveries', 'address', 'text', NULL),
        ('deliveries', 'delivery_ts', 'time', NULL), ('deliveries', 'rate', 'whole', NULL),
        ('deliveries', 'sum', 'number', NULL), ('deliveries', 'tip_sum', 'number', NULL)
    ) required(feed, field_name, kind, longest) USING (feed)
)
WHERE problem IS NOT NULL

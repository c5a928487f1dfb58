SELECT object_id AS delivery_key, load_id, update_ts, loaded_at, is_current,
       doc ->> 'order_id' AS order_key, doc ->> 'courier_id' AS courier_key,
       date_trunc('second', as_time(doc -> 'delivery_ts')) AS delivery_date,
       as_rating(doc -> 'rate') AS rate, as_amount(doc -> 'sum') AS order_sum, as_amount(doc -> 'tip_sum') AS tip,
       street_name, try_cast(as_whole(house) AS SMALLINT) AS house_num,
       try_cast(as_whole(flat) AS SMALLINT) AS flat_num,
       coalesce(length(street_name) <= 255 AND house_num IS NOT NULL AND flat_num IS NOT NULL, false) AS has_address
FROM (
    SELECT *, string_split(doc ->> 'address', ',') AS pieces,
           pieces[1] AS street_name, to_json(pieces[2]) AS house, to_json(substr(pieces[3], 5)) AS flat
    FROM document_versions WHERE feed = 'deliveries'
)

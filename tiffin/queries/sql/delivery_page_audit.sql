SELECT min(load_id) AS first_load_id, feed, loaded_at, from_ts, page_offset, count(*) AS attempts,
       count(*) - count(size) AS failed_attempts, last(http_status ORDER BY load_id) AS last_status,
       arg_max(size, load_id)::INT AS elements, count(size) = 0 AS needs_refetch
FROM (
    SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(page_body) AND regexp_matches(page_body, '^\s*\[')
                            THEN json_array_length(page_body) END AS size
    FROM delivery_pages
)
GROUP BY feed, loaded_at, from_ts, page_offset

SELECT product_key, count(*) AS occurrences_estimate, (sum(count(*)) OVER ())::BIGINT AS total_occurrences
FROM closed_purchases
GROUP BY product_key
QUALIFY 500 * occurrences_estimate >= total_occurrences

-- Two documents are equal by value if they have the same leaves at the same paths.
SELECT feed, object_id, load_id, update_ts, object_value, count(*) OVER (PARTITION BY feed, object_id) AS writes
FROM (
    SELECT feed, object_id, load_id, update_ts, object_value,
           list_sort(list((node.fullkey, if(node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
               try_cast(node.atom AS DOUBLE)::VARCHAR, coalesce(node.atom::VARCHAR, node.type))))) AS leaves
    FROM document_versions, json_tree(doc) node
    GROUP BY 1, 2, 3, 4, 5
    QUALIFY leaves IS DISTINCT FROM lag(leaves) OVER (PARTITION BY feed, object_id ORDER BY update_ts, load_id)
)
QUALIFY row_number() OVER (PARTITION BY feed, object_id ORDER BY update_ts DESC, load_id DESC) = 1

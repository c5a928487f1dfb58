SELECT feed, month, field_name, json_type, count(*) AS documents, feed_documents,
       min(min(loaded_at)) OVER (PARTITION BY feed, field_name, json_type) AS first_loaded_at
FROM (
    SELECT d.*, member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
               WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM (
        SELECT feed, doc, loaded_at, date_trunc('month', loaded_at)::DATE AS month,
               count(*) OVER (PARTITION BY feed, month) AS feed_documents
        FROM document_versions
    ) d, json_each(doc) member
)
GROUP BY feed, month, field_name, json_type, feed_documents

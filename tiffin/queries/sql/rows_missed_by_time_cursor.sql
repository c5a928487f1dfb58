SELECT feed, load_id, object_id, update_ts, loaded_at, cursor_ts, is_current,
       bool_and(update_ts < cursor_ts) OVER (PARTITION BY feed, object_id) AS key_never_read
FROM (
    SELECT *, greatest(TIMESTAMP '2022-01-01', date_trunc('second', max(update_ts) OVER (
                  PARTITION BY feed ORDER BY loaded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP))) AS cursor_ts
    FROM document_versions
)
QUALIFY update_ts < cursor_ts

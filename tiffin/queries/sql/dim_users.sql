SELECT object_id AS user_key, doc ->> 'name' AS user_name, doc ->> 'login' AS user_login
FROM document_versions
WHERE feed = 'users' AND user_name IS NOT NULL AND user_login IS NOT NULL
QUALIFY load_id = min(load_id) OVER (PARTITION BY object_id)

SELECT object_id AS courier_key, words[1] AS courier_name, words[2] AS courier_surname
FROM (SELECT object_id, string_split(doc ->> 'name', ' ') AS words FROM current_documents WHERE feed = 'couriers')
WHERE length(object_id) <= 24 AND length(words[1]) <= 255 AND length(words[2]) <= 255

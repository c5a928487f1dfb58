"""Independent brute-force DuckDB reference queries for the exact corpus operators."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT doc.id, CAST(item.id AS VARCHAR) AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""

NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT own.doc_id, other.doc_id AS other_id, count(*) AS size
    FROM shingles own JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes own USING (doc_id) JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * shared.size >= 80 * (own.size + other.size - shared.size)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, size AS n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""

PASSAGES_REMOVED_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS place,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS phrase
    FROM texts
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS size, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(size, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

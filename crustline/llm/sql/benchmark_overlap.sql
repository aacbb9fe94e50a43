-- Each document's words that lie in a window of ten words of an item, or in a whole shorter item.
WITH listed AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT * FROM benchmark)
),
windows AS (
    SELECT item_id, least(len(words), 10) AS width, words[place:place + 9] AS passage
    FROM listed, generate_series(1, greatest(len(words) - 9, 1)) AS places(place)
    WHERE doc_id IS NULL AND len(words) > 0
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM listed
    WHERE doc_id IS NOT NULL
),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS next_words
    FROM placed
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM (SELECT *, next_words[:width] AS passage FROM ahead, (SELECT DISTINCT width FROM windows))
    JOIN windows USING (width, passage)
)
SELECT
    doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM listed LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, len(words)

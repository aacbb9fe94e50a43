-- Each document's measures, its lines that are frequent in its source, and the verdict.
WITH listed AS (
    SELECT
        doc_id, source, text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM listed
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS passage
    FROM placed
    QUALIFY place <= n - 4
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
         range(5) AS steps(step)
    GROUP BY doc_id
),
hosted AS (
    SELECT *, count(DISTINCT coalesce(md5(text), '')) OVER (PARTITION BY source) AS on_host
    FROM documents
),
lines AS (
    SELECT
        doc_id, line, on_host,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        regexp_replace(lower(line), '\PL+', '', 'g') AS letters,
        count(DISTINCT digest) OVER (PARTITION BY source, letters) AS with_line
    FROM (
        SELECT doc_id, source, on_host, md5(text) AS digest, unnest(split(text, chr(10))) AS line
        FROM hosted
    )
),
by_lines AS (
    SELECT
        doc_id,
        count(*) - count(DISTINCT line) AS duplicates,
        count(*) FILTER (is_frequent) AS frequent_lines,
        sum(line_words) FILTER (is_frequent) AS frequent_words
    FROM (
        SELECT *, letters <> '' AND with_line > least(greatest(5, on_host / 50), 10000) AS is_frequent
        FROM lines
        WHERE line_words > 0
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    coalesce(duplicates, 0) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND n_words - coalesce(frequent_words, 0) >= greatest(10, 0.3 * n_words) AS kept,
    coalesce(frequent_lines, 0) AS n_boilerplate_lines,
    coalesce(frequent_words, 0)::BIGINT AS n_boilerplate_words
FROM listed LEFT JOIN repeats USING (doc_id) LEFT JOIN by_lines USING (doc_id)

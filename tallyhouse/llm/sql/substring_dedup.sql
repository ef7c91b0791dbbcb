WITH
lists AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list
    FROM documents
),
words AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM lists),
passages AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER fifty AS passage
    FROM words
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER fifty = 50
),
repeats AS (SELECT * FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, true AS gone FROM repeats
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents
LEFT JOIN words USING (doc_id)
LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id

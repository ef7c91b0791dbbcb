WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS list
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(list[first:first + 4], ' ') AS shingle
    FROM (SELECT doc_id, list, unnest(range(1, greatest(len(list) - 4, 1) + 1)) AS first FROM words)
    WHERE len(list) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles AS a
    JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    JOIN sizes AS own ON own.doc_id = a.doc_id
    JOIN sizes AS theirs ON theirs.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, own.size, theirs.size
    HAVING 100 * count(*) >= 80 * (own.size + theirs.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT
    doc_id,
    coalesce(size, 0) AS n_shingles,
    component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = components.doc_id) AS n_links
FROM (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id) AS components
LEFT JOIN sizes USING (doc_id)

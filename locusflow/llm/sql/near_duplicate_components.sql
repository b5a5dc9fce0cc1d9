-- All documents that share a shingle are compared, and links are followed as far as they lead.
WITH RECURSIVE tokenised AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ')
                FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM tokenised WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS n_common
    FROM shingles l JOIN shingles r ON l.shingle = r.shingle AND l.doc_id <> r.doc_id
    GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * n_common >= 80 * (l.n_shingles + r.n_shingles - n_common)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles

WITH RECURSIVE
words AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM words WHERE len(words) > 0)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id),
links AS (
    SELECT c.doc_id, c.other_id
    FROM common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = c.other_id
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other_id FROM reached r JOIN links l ON l.doc_id = r.other_id)
SELECT d.doc_id,
       coalesce(s.size, 0) AS n_shingles,
       (SELECT min(other_id) FROM reached r WHERE r.doc_id = d.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = d.doc_id) AS n_links
FROM documents d LEFT JOIN sizes s ON s.doc_id = d.doc_id

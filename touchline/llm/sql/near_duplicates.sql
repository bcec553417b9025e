WITH RECURSIVE split AS (
    SELECT doc_id, row_number() OVER (ORDER BY doc_id NULLS LAST, text) AS node,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents),
numbered AS (
    SELECT node, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT node, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                    lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM numbered
    WINDOW w AS (PARTITION BY node ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)),
sizes AS (
    SELECT node, doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (node)
    GROUP BY ALL),
links AS (
    SELECT a.node, b.node AS other
    FROM (shingles JOIN sizes USING (node)) a
    JOIN (shingles JOIN sizes USING (node)) b ON a.shingle = b.shingle AND a.node != b.node
    GROUP BY a.node, b.node, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
reached(node, other_id) AS (
    SELECT node, doc_id FROM sizes
    UNION
    SELECT other, other_id FROM reached JOIN links USING (node))
SELECT doc_id, n_shingles,
       (SELECT min(other_id) FROM reached WHERE node = sizes.node) AS component_id,
       (SELECT count(*) FROM links WHERE node = sizes.node) AS n_links
FROM sizes

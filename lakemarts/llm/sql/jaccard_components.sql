WITH RECURSIVE
split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest(list_transform(
            range(1, greatest(len(words) - 4, 1) + 1),
            lambda place: array_to_string(words[place:place + 4], ' ')
        )) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS overlap
    FROM shingles AS a
    JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other
    FROM shared
    JOIN sizes AS a ON a.doc_id = shared.doc_id
    JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * overlap >= 75 * (a.size + b.size - overlap)
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT links.other, reached.origin FROM reached JOIN links USING (doc_id)
)
SELECT
    doc_id,
    size AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes

WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM places
    QUALIFY len(shingle) = 5 OR place = 1
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * n >= 80 * (one.n_shingles + other.n_shingles - n)
),
components (doc_id, component_id) USING KEY (doc_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION ALL
    SELECT b, min(changed.component_id)
    FROM components changed JOIN links ON a = changed.doc_id
        JOIN recurring.components old ON old.doc_id = b
    WHERE changed.component_id < old.component_id
    GROUP BY b
)
SELECT doc_id, n_shingles, component_id FROM sizes JOIN components USING (doc_id)

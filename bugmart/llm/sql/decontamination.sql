WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark
    )
),
item_phrases AS (
    SELECT item_id::VARCHAR AS item, unnest([
        words[n:n + 12] FOR n IN generate_series(1, greatest(len(words) - 12, 1))
    ]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts WHERE NOT is_item
),
surroundings AS (
    SELECT *, [lag(word, 1, '') OVER in_text]
        || list(word) OVER (in_text ROWS BETWEEN CURRENT ROW AND 14 FOLLOWING) AS around
    FROM places WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
found AS (
    SELECT doc_id, place, phrase, around[2:len(phrase) + 1] = phrase AS is_exact
    FROM surroundings JOIN (SELECT DISTINCT phrase FROM item_phrases) ON word = phrase[1]
    WHERE list_bool_and([
        list_contains(around[greatest(n - 1, 1):n + 3], term) FOR term, n IN phrase
    ])
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n
    FROM (SELECT doc_id, unnest(range(place, place + len(phrase))) AS hit FROM found WHERE is_exact)
    GROUP BY doc_id
),
quoted AS (
    SELECT doc_id, count(DISTINCT item) AS n, string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM found JOIN item_phrases USING (phrase) WHERE is_exact GROUP BY doc_id
),
near AS (
    SELECT doc_id, count(*) AS n FROM found WHERE NOT is_exact GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(hits.n, 0) AS n_hit,
    coalesce(quoted.n, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    coalesce(near.n, 0) AS n_near
FROM texts LEFT JOIN hits USING (doc_id) LEFT JOIN quoted USING (doc_id)
    LEFT JOIN near USING (doc_id)
WHERE NOT is_item

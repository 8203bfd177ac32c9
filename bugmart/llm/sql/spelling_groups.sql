WITH RECURSIVE runs AS (
    SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents
),
words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
           count(*) AS n
    FROM runs
    WHERE length(run) >= 6
    GROUP BY 1
    HAVING n >= 5
),
shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
near AS (
    SELECT one.word, other.word AS other
    FROM shortened one JOIN shortened other USING (place, rest)
    WHERE one.word != other.word
    UNION
    SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
    UNION
    SELECT rest, word FROM shortened WHERE rest IN (SELECT word FROM words)
),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS form,
           max(n) AS form_n
    FROM near JOIN words ON words.word = other
    GROUP BY 1
),
forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN form_n >= 5 * n THEN form END AS form,
           CASE WHEN form_n >= 5 * n THEN form_n END AS form_n
    FROM words LEFT JOIN best USING (word)
),
chains AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN chains ON forms.form = chains.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word)

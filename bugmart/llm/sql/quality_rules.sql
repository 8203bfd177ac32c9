WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS run
    FROM places
),
repeated AS (
    SELECT doc_id, place FROM runs WHERE len(run) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY 1
),
stop_words AS (
    SELECT doc_id, count(*) AS n FROM places
    WHERE lower(word) IN (SELECT unnest(string_split(
        'a and are as at be by for from have in is it not of on that the this to was with '
        || 'au ce dans de des du en est et il la le les ne par pas pour que qui sur un une '
        || 'als auf das dem den der die ein eine für im ist mit nicht sich und von zu '
        || 'al con del el es las lo los no para por se su una y', ' ')))
    GROUP BY 1
),
counts AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        coalesce(stop_words.n, 0) AS n_stop_words,
        len(lines) AS n_lines,
        len([line FOR line IN lines
            IF regexp_matches(line, '^[[:space:]]*[-*•‣◦][[:space:]]')]) AS n_bullet_lines,
        len([line FOR line IN lines
            IF regexp_matches(line, '(\.\.\.|…)[[:space:]]*$')]) AS n_ellipsis_lines
    FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN stop_words USING (doc_id)
),
judged AS (
    SELECT *, [name FOR name IN [
        IF(n_words < 20, 'length', NULL),
        IF(100 * n_repeat_words > 30 * n_words, 'repetition', NULL),
        IF(word_chars NOT BETWEEN greatest(3 * n_words, 1) AND 10 * n_words, 'word_length', NULL),
        IF(100 * n_symbols > 10 * n_words, 'symbols', NULL),
        IF(100 * n_capitals > 40 * word_chars, 'capitals', NULL),
        IF(100 * n_stop_words < greatest(2 * n_words, 1), 'stop_words', NULL),
        IF(100 * n_dup_lines > 50 * n_lines, 'duplicate_lines', NULL),
        IF(100 * n_bullet_lines > 90 * n_lines, 'bullet_lines', NULL),
        IF(100 * n_ellipsis_lines > 30 * n_lines, 'ellipsis_lines', NULL)
    ] IF name IS NOT NULL] AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    len(failed_rules) = 0 AS kept,
    n_capitals, n_stop_words, n_lines, n_bullet_lines, n_ellipsis_lines, failed_rules
FROM judged

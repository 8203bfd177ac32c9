-- with: versions
SELECT bug_id, (row_number() OVER spells)::INTEGER AS spell_no, status_name, entered_on,
       lead(entered_on) OVER spells AS left_on,
       (coalesce(left_on, (SELECT max(started) FROM versions)) - entered_on)::INTEGER AS spell_days
FROM (
    SELECT bug_id, status_name, min(started) AS entered_on
    FROM (SELECT *, n - row_number() OVER (PARTITION BY bug_id, status_name ORDER BY n) AS stretch
          FROM versions)
    GROUP BY bug_id, status_name, stretch
)
WINDOW spells AS (PARTITION BY bug_id ORDER BY entered_on)

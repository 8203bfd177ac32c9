-- with: staged_rows
WITH RECURSIVE spelled AS (
    SELECT os_name, os_version, replace(lower(os_name), ' ', '') AS form,
           replace(lower(os_version), ' ', '') AS version_form
    FROM staged_rows
),
forms AS (
    SELECT form, count(*) AS n, length(form) >= 5 AND form <> 'unknown' AS eligible,
           regexp_replace(form, '[^0-9]', '', 'g') AS digits,
           [left(form, i) || substr(form, i + 2) FOR i IN range(length(form))] AS shortened
    FROM spelled
    GROUP BY form
),
pointers AS (
    SELECT a.form, first(b.form ORDER BY b.n DESC, b.form) AS target
    FROM forms a JOIN forms b ON left(a.form, 1) = left(b.form, 1) AND a.digits = b.digits
    WHERE a.form = b.form OR a.eligible AND b.eligible AND (
        list_contains(a.shortened, b.form) OR list_contains(b.shortened, a.form)
        OR len([pair FOR pair IN list_zip(a.shortened, b.shortened) IF pair[1] = pair[2]]) > 0)
    GROUP BY a.form
),
ends AS (
    SELECT form, form AS last_form FROM pointers WHERE target = form
    UNION ALL
    SELECT p.form, last_form FROM pointers p JOIN ends ON target = ends.form AND target <> p.form
),
names AS (
    SELECT form AS last_form, os_name AS usual_name FROM spelled GROUP BY form, os_name
    QUALIFY row_number() OVER (PARTITION BY form ORDER BY count(*) DESC, os_name) = 1
),
named AS (SELECT * FROM spelled JOIN ends USING (form) JOIN names USING (last_form)),
usual_versions AS (
    SELECT usual_name, version_form, os_version AS usual_version FROM named GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY usual_name, version_form
                               ORDER BY count(*) DESC, os_version) = 1
)
SELECT os_name, os_version, count(*) AS staged_rows, usual_name, usual_version
FROM named JOIN usual_versions USING (usual_name, version_form)
GROUP BY ALL

SELECT file_name, file_name LIKE 'tracker-dump-%.csv' AS is_selected,
       if(written = '', fetched_at::DATE, try_cast(written AS DATE)) AS snapshot_date,
       CASE WHEN written = '' THEN 'fetched' WHEN snapshot_date IS NULL THEN 'impossible'
            ELSE 'name' END AS date_source,
       if(is_selected, count(*) FILTER (is_selected) OVER (ORDER BY file_name), NULL) AS load_order,
       strlen(csv_text) AS size_bytes
FROM (SELECT *, regexp_extract(file_name, '\d{4}-\d\d-\d\d') AS written FROM dump_files)

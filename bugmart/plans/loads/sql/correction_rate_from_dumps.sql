-- with: staged_versions
SELECT * EXCLUDE (hundredths), bugs_resolved / bugs_created AS correction_rate,
       printf('%d.%02d%%', hundredths // 100, hundredths % 100) AS rate_label
FROM (
    SELECT product_version_name, count(*) AS bugs_created,
           nullif(count(*) FILTER (resolution_name IN ('fixed', 'resolved', 'won''t fix',
                                   'unable to reproduce', 'no change required')), 0)
                                       AS bugs_resolved,
           (20000 * bugs_resolved + bugs_created) // (2 * bugs_created) AS hundredths
    FROM (FROM staged_versions QUALIFY snapshot_date = max(snapshot_date)
        OVER (PARTITION BY bug_id))
    GROUP BY product_version_name
)

-- with: staged_versions
WITH kept AS (
    SELECT lower(rtrim(os_platform, ' ')) AS match_platform,
           lower(rtrim(os_name, ' ')) AS match_name,
           lower(rtrim(os_version, ' ')) AS match_version, os_id AS stored_id
    FROM dim_os
),
seen AS (
    SELECT os_platform AS match_platform, os_name AS match_name, os_version AS match_version,
           count(*) AS uses, min(snapshot_date) AS first_seen
    FROM staged_versions GROUP BY ALL
)
SELECT match_platform, match_name, match_version, stored_id,
       coalesce(stored_id, greatest(max(stored_id) OVER (), 0) + row_number() OVER (
           PARTITION BY stored_id ORDER BY first_seen, match_platform, match_name, match_version))
               AS os_id,
       coalesce(uses, 0) AS staged_rows
FROM kept FULL JOIN seen USING (match_platform, match_name, match_version)
WHERE stored_id IS NOT NULL
   OR [match_platform, match_name, match_version] <> ['unknown', 'unknown', 'unknown']

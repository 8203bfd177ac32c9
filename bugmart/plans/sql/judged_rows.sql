-- with: cleaned_rows
-- Every cleaned row with the reason why it is rejected, if it is.
SELECT *,
       coalesce(fault, if(count(DISTINCT v) FILTER (fault IS NULL)
                              OVER (PARTITION BY snapshot_date, bug_id) > 1, 'conflict', NULL))
                                  AS reason
FROM cleaned_rows

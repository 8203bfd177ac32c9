-- with: merged_members
SELECT * FROM merged_members WHERE dimension <> 'user'

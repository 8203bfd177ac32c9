-- with: merged_members
SELECT match_name, stored_id, member_id AS user_id, member_name AS username, first_seen
FROM merged_members
WHERE dimension = 'user'

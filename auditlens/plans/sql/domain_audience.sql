-- uses: users_with_groups, content_map
SELECT DISTINCT view_date, user_id, group_domain AS domain
FROM users_with_groups
WHERE group_domain IN (SELECT project_domain FROM content_map)

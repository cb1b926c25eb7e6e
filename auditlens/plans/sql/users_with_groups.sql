-- uses: users_daily, user_groups_daily, group_domain_map
SELECT d.view_date, d.user_id, d.system_user_id, d.user_email, g.group_name, g.group_id, m.group_domain
FROM users_daily d
LEFT JOIN user_groups_daily g ON g.user_id = d.user_id AND g.view_date = d.view_date
LEFT JOIN group_domain_map m ON m.group_id = g.group_id

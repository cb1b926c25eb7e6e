-- uses: user_groups_daily, group_domain_map
SELECT d.*, m.group_name AS current_group_name, m.group_domain
FROM user_groups_daily d LEFT JOIN group_domain_map m ON m.group_id = d.group_id

SELECT id AS group_id, name AS group_name, left(name, strpos(name, ' - ') - 1) AS group_domain
FROM site_groups
WHERE site_id = 5 AND strpos(name, ' - ') > 0

WITH e AS (SELECT DISTINCT * FROM historical_events)
SELECT 'repeated_rows' AS check_name, (SELECT COUNT(*) FROM historical_events) - (SELECT COUNT(DISTINCT id) FROM historical_events) AS n
UNION ALL SELECT 'unknown_type', COUNT(*) FROM e WHERE historical_event_type_id NOT IN (SELECT type_id FROM historical_event_types)
UNION ALL SELECT 'null_actor', COUNT(*) FROM e WHERE hist_actor_user_id IS NULL
UNION ALL SELECT 'null_target_site', COUNT(*) FROM e WHERE hist_target_site_id IS NULL
UNION ALL SELECT 'null_email', COUNT(*) FROM system_users WHERE email IS NULL
UNION ALL SELECT 'shared_email', COUNT(*) FROM (SELECT email FROM system_users WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1) s
UNION ALL SELECT 'email_case_clash', COUNT(*) FROM (SELECT lower(trim(email)) FROM system_users WHERE email IS NOT NULL
                                                    GROUP BY 1 HAVING COUNT(DISTINCT email) > 1) s
UNION ALL SELECT 'accounts_without_system_user', COUNT(*) FROM users WHERE system_user_id NOT IN (SELECT id FROM system_users)
UNION ALL SELECT 'orphan_projects', COUNT(*) FROM projects WHERE parent_project_id IS NOT NULL
                                        AND parent_project_id NOT IN (SELECT id FROM projects)
UNION ALL SELECT 'cross_site_projects', COUNT(*) FROM projects c JOIN projects p ON p.id = c.parent_project_id WHERE c.site_id <> p.site_id
UNION ALL SELECT 'memberships_without_account', COUNT(*) FROM group_users WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'unnamed_groups', COUNT(*) FROM site_groups WHERE name IS NULL

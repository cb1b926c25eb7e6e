WITH e AS (SELECT DISTINCT * FROM historical_events)
SELECT id AS event_id, 'unknown_type' AS reason FROM e
WHERE historical_event_type_id NOT IN (SELECT type_id FROM historical_event_types)
UNION ALL SELECT id, 'dangling_actor' FROM e
WHERE hist_actor_user_id IS NOT NULL AND hist_actor_user_id NOT IN (SELECT id FROM hist_users)
UNION ALL SELECT id, 'dangling_target' FROM e
WHERE hist_target_user_id IS NOT NULL AND hist_target_user_id NOT IN (SELECT id FROM hist_users)
UNION ALL SELECT id, 'dangling_project' FROM e
WHERE hist_project_id IS NOT NULL AND hist_project_id NOT IN (SELECT id FROM hist_projects)
UNION ALL SELECT id, 'dangling_workbook' FROM e
WHERE hist_workbook_id IS NOT NULL AND hist_workbook_id NOT IN (SELECT id FROM hist_workbooks)
UNION ALL SELECT id, 'dangling_view' FROM e
WHERE hist_view_id IS NOT NULL AND hist_view_id NOT IN (SELECT id FROM hist_views)
UNION ALL SELECT id, 'dangling_group' FROM e
WHERE hist_group_id IS NOT NULL AND hist_group_id NOT IN (SELECT id FROM hist_groups)

SELECT 'historical_events' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT id) AS distinct_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM historical_events
UNION ALL
SELECT 'historical_event_types' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT type_id) AS distinct_ids,
       COUNT(*) FILTER (WHERE type_id IS NULL) AS null_ids FROM historical_event_types
UNION ALL
SELECT 'hist_users' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT id) AS distinct_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM hist_users
UNION ALL
SELECT 'system_users' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT id) AS distinct_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM system_users
UNION ALL
SELECT 'users' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT id) AS distinct_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM users
UNION ALL
SELECT 'site_groups' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT id) AS distinct_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM site_groups
UNION ALL
SELECT 'hist_groups' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT id) AS distinct_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM hist_groups
UNION ALL
SELECT 'group_users' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT id) AS distinct_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM group_users
UNION ALL
SELECT 'projects' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT id) AS distinct_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM projects
UNION ALL
SELECT 'hist_projects' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT id) AS distinct_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM hist_projects
UNION ALL
SELECT 'hist_workbooks' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT id) AS distinct_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM hist_workbooks
UNION ALL
SELECT 'hist_views' AS table_name, COUNT(*) AS rows_read, COUNT(DISTINCT id) AS distinct_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM hist_views

-- uses: group_change_log
WITH last AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, group_id ORDER BY change_time DESC, event_id DESC) AS r
                 FROM group_change_log) x WHERE r = 1
),
cur AS (SELECT DISTINCT user_id, group_id FROM group_users WHERE site_id = 5)
SELECT l.user_id, l.group_id,
       CASE WHEN c.user_id IS NOT NULL THEN 'member_after_remove' ELSE 'missing_after_add' END AS kind,
       l.change_time AS last_change_time
FROM last l LEFT JOIN cur c ON c.user_id = l.user_id AND c.group_id = l.group_id
WHERE (c.user_id IS NOT NULL AND l.update_type = 'REMOVED') OR (c.user_id IS NULL AND l.update_type = 'ADDED')

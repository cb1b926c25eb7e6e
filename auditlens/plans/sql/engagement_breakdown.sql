-- uses: users_with_groups, access_rows
WITH m AS (
  SELECT view_date, system_user_id, 'all' AS level, NULL AS name FROM users_with_groups
  UNION SELECT view_date, system_user_id, 'department', group_domain FROM users_with_groups WHERE group_domain IS NOT NULL
  UNION SELECT view_date, system_user_id, 'group', group_name FROM users_with_groups WHERE group_name IS NOT NULL
),
d AS (
  SELECT m.*, a.system_user_id AS active
  FROM m LEFT JOIN (SELECT DISTINCT system_user_id, event_date FROM access_rows) a
    ON a.system_user_id = m.system_user_id AND a.event_date = m.view_date
),
p AS (
  SELECT 'week' AS period, CAST(date_trunc('week', view_date) AS DATE) AS period_start, * FROM d
  UNION ALL SELECT 'month', CAST(date_trunc('month', view_date) AS DATE), * FROM d
  UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', view_date) AS DATE), * FROM d
  UNION ALL SELECT 'all', NULL, * FROM d
)
SELECT period, period_start, level, name, COUNT(DISTINCT system_user_id) AS members, COUNT(DISTINCT active) AS engaged,
       100.0 * COUNT(DISTINCT active) / COUNT(DISTINCT system_user_id) AS engagement_pct
FROM p GROUP BY ALL

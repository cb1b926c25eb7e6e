-- uses: users_with_groups, access_rows
SELECT CAST(date_trunc('month', m.view_date) AS DATE) AS month, m.group_domain,
       COUNT(DISTINCT m.user_id) AS members,
       COUNT(DISTINCT CASE WHEN a.system_user_id IS NOT NULL THEN m.user_id END) AS engaged,
       100.0 * COUNT(DISTINCT CASE WHEN a.system_user_id IS NOT NULL THEN m.user_id END) / COUNT(DISTINCT m.user_id)
         AS engagement_pct
FROM (SELECT DISTINCT view_date, user_id, system_user_id, group_domain FROM users_with_groups
      WHERE group_domain IS NOT NULL) m
LEFT JOIN (SELECT DISTINCT system_user_id, event_date FROM access_rows) a
  ON a.system_user_id = m.system_user_id AND a.event_date = m.view_date
GROUP BY 1, 2

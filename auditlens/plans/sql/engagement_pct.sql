-- uses: users_daily, access_rows
SELECT CAST(date_trunc('month', d.view_date) AS DATE) AS month,
       COUNT(DISTINCT d.system_user_id) AS licensed_users,
       COUNT(DISTINCT CASE WHEN a.system_user_id IS NOT NULL THEN d.system_user_id END) AS engaged_users,
       100.0 * COUNT(DISTINCT CASE WHEN a.system_user_id IS NOT NULL THEN d.system_user_id END)
         / COUNT(DISTINCT d.system_user_id) AS engagement_pct
FROM users_daily d
LEFT JOIN (SELECT DISTINCT system_user_id, event_date FROM access_rows) a
  ON a.system_user_id = d.system_user_id AND a.event_date = d.view_date
GROUP BY 1

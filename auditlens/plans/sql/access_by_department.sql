-- uses: users_with_groups, access_rows
SELECT CAST(date_trunc('month', a.event_date) AS DATE) AS month, d.group_domain,
       COUNT(*) AS accesses, COUNT(DISTINCT a.system_user_id) AS users
FROM access_rows a
LEFT JOIN (SELECT DISTINCT system_user_id, view_date, group_domain FROM users_with_groups
           WHERE group_domain IS NOT NULL) d
  ON d.system_user_id = a.system_user_id AND d.view_date = a.event_date
GROUP BY 1, 2

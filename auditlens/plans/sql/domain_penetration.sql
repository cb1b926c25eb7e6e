-- uses: domain_audience, access_rows, content_map, users_daily
WITH used AS (
  SELECT DISTINCT d.view_date, d.user_id, c.project_domain AS domain
  FROM access_rows a
  JOIN content_map c ON c.project_id = a.project_id
  JOIN users_daily d ON d.system_user_id = a.system_user_id AND d.view_date = a.event_date
)
SELECT CAST(date_trunc('month', au.view_date) AS DATE) AS month, au.domain,
       COUNT(DISTINCT au.user_id) AS audience,
       COUNT(DISTINCT CASE WHEN u.user_id IS NOT NULL THEN au.user_id END) AS reached,
       100.0 * COUNT(DISTINCT CASE WHEN u.user_id IS NOT NULL THEN au.user_id END) / COUNT(DISTINCT au.user_id)
         AS penetration_pct
FROM domain_audience au
LEFT JOIN used u ON u.view_date = au.view_date AND u.user_id = au.user_id AND u.domain = au.domain
GROUP BY 1, 2

-- uses: domain_audience, access_rows, content_map, users_daily
WITH used AS (
  SELECT a.event_date, a.system_user_id, a.workbook_id, c.project_domain AS domain
  FROM access_rows a JOIN content_map c ON c.project_id = a.project_id
),
members AS (
  SELECT u.event_date AS day, u.domain, u.workbook_id, d.user_id
  FROM used u
  JOIN users_daily d ON d.system_user_id = u.system_user_id AND d.view_date = u.event_date
  JOIN domain_audience au ON au.view_date = u.event_date AND au.user_id = d.user_id AND au.domain = u.domain
),
days AS (
  SELECT view_date AS day, domain, NULL::BIGINT AS workbook_id, user_id AS member, NULL::BIGINT AS hit FROM domain_audience
  UNION ALL SELECT day, domain, NULL, NULL, user_id FROM members
  UNION ALL SELECT day, domain, workbook_id, NULL, user_id FROM members WHERE workbook_id IS NOT NULL
  UNION ALL SELECT event_date, domain, workbook_id, NULL, NULL FROM used WHERE workbook_id IS NOT NULL
),
p AS (
  SELECT 'month' AS period, CAST(date_trunc('month', day) AS DATE) AS period_start, * FROM days
  UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', day) AS DATE), * FROM days
  UNION ALL SELECT 'all', NULL, * FROM days
),
counted AS (
  SELECT period, period_start, domain, workbook_id, COUNT(DISTINCT hit) AS reached, COUNT(DISTINCT member) AS members
  FROM p GROUP BY 1, 2, 3, 4
),
sized AS (
  SELECT *, SUM(members) OVER (PARTITION BY period, period_start, domain)::BIGINT AS audience FROM counted
)
SELECT period, period_start, domain, workbook_id, audience, reached, 100.0 * reached / audience AS penetration_pct
FROM sized WHERE audience > 0

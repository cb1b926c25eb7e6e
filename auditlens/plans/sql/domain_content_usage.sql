-- uses: access_rows, content_map
WITH a AS (
  SELECT r.*, c.project_domain, c.project_sub_domain, CAST(date_trunc('month', r.event_date) AS DATE) AS month
  FROM access_rows r LEFT JOIN content_map c ON c.project_id = r.project_id
),
p AS (
  SELECT 'month' AS period, month AS period_start, 'domain' AS level, project_domain AS domain, NULL AS folder, * FROM a
  UNION ALL SELECT 'month', month, 'sub_domain', project_domain, project_sub_domain, * FROM a
  UNION ALL SELECT 'all', NULL, 'domain', project_domain, NULL, * FROM a
  UNION ALL SELECT 'all', NULL, 'sub_domain', project_domain, project_sub_domain, * FROM a
)
SELECT period, period_start, level, domain AS project_domain, folder AS project_sub_domain, COUNT(*) AS accesses,
       COUNT(*) FILTER (WHERE access_kind = 'view') AS views, COUNT(*) FILTER (WHERE access_kind = 'export') AS exports,
       COUNT(*) FILTER (WHERE access_kind = 'subscription') AS subscriptions, COUNT(DISTINCT system_user_id) AS users,
       COUNT(DISTINCT workbook_id) AS workbooks
FROM p GROUP BY period, period_start, level, domain, folder

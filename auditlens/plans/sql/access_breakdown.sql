-- uses: access_rows, content_map
WITH a AS (
  SELECT r.event_date, r.access_kind, r.system_user_id, r.event_type, c.project_domain, r.actor_site_id
  FROM access_rows r LEFT JOIN content_map c ON c.project_id = r.project_id
),
d AS (
  SELECT event_date, access_kind, system_user_id, 'total' AS dimension, NULL AS value FROM a
  UNION ALL SELECT event_date, access_kind, system_user_id, 'event_type', event_type FROM a
  UNION ALL SELECT event_date, access_kind, system_user_id, 'project_domain', project_domain FROM a
  UNION ALL SELECT event_date, access_kind, system_user_id, 'actor_site', CAST(actor_site_id AS VARCHAR) FROM a
),
p AS (
  SELECT 'day' AS period, event_date AS period_start, * FROM d
  UNION ALL SELECT 'week', CAST(date_trunc('week', event_date) AS DATE), * FROM d
  UNION ALL SELECT 'month', CAST(date_trunc('month', event_date) AS DATE), * FROM d
  UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', event_date) AS DATE), * FROM d
  UNION ALL SELECT 'all', NULL, * FROM d
)
SELECT period, period_start, dimension, value, COUNT(*) AS accesses,
       COUNT(*) FILTER (WHERE access_kind = 'view') AS views, COUNT(*) FILTER (WHERE access_kind = 'export') AS exports,
       COUNT(*) FILTER (WHERE access_kind = 'subscription') AS subscriptions, COUNT(DISTINCT system_user_id) AS users
FROM p GROUP BY period, period_start, dimension, value

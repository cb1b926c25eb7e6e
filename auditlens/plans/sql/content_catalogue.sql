-- uses: sessionized_events, content_map
WITH snapshots AS (
  SELECT 'workbook' AS content_type, id AS snapshot, workbook_id AS content_id, name FROM hist_workbooks
  UNION ALL
  SELECT 'datasource', id, datasource_id, name FROM hist_datasources
),
mentions AS (
  SELECT s.content_type, s.content_id, e.id, e.created_at, e.historical_event_type_id AS type_id, p.project_id,
         a.event_time AS accessed_at
  FROM (SELECT DISTINCT * FROM historical_events) e
  JOIN snapshots s ON s.snapshot = CASE s.content_type WHEN 'workbook' THEN e.hist_workbook_id ELSE e.hist_datasource_id END
  LEFT JOIN hist_projects p ON p.id = e.hist_project_id
  LEFT JOIN sessionized_events a ON a.event_id = e.id AND a.event_type_id BETWEEN 2 AND 7
),
placed AS (
  SELECT content_type, content_id, project_id FROM mentions WHERE project_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY content_type, content_id ORDER BY created_at DESC, id DESC) = 1
),
dates AS (
  SELECT content_type, content_id, MAX(accessed_at) AS last_access,
         MAX(created_at) FILTER (WHERE type_id = CASE content_type WHEN 'workbook' THEN 10 ELSE 11 END) AS published_at
  FROM mentions GROUP BY 1, 2
),
names AS (
  SELECT content_type, content_id, ARG_MAX(name, snapshot) FILTER (WHERE name IS NOT NULL) AS name FROM snapshots GROUP BY 1, 2
)
SELECT n.content_type, n.content_id, n.name, p.project_id, c.project_domain, c.project_sub_domain, d.published_at, d.last_access
FROM names n
LEFT JOIN placed p USING (content_type, content_id)
LEFT JOIN dates d USING (content_type, content_id)
LEFT JOIN content_map c ON c.project_id = p.project_id

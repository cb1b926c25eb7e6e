-- uses: access_rows, content_map
WITH a AS (SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS month FROM access_rows WHERE workbook_id IS NOT NULL),
p AS (
  SELECT month, workbook_id, project_id,
         ROW_NUMBER() OVER (PARTITION BY month, workbook_id ORDER BY COUNT(*) DESC, project_id ASC NULLS LAST) AS r
  FROM a GROUP BY month, workbook_id, project_id
)
SELECT t.month, t.workbook_id, c.project_domain, t.accesses, t.users
FROM (SELECT month, workbook_id, COUNT(*) AS accesses, COUNT(DISTINCT system_user_id) AS users FROM a GROUP BY 1, 2) t
JOIN p ON p.month = t.month AND p.workbook_id = t.workbook_id AND p.r = 1
LEFT JOIN content_map c ON c.project_id = p.project_id

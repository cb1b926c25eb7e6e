-- uses: access_rows, workbook_publications
WITH creators AS (
  SELECT workbook_id, system_user_id AS creator FROM workbook_publications
  QUALIFY ROW_NUMBER() OVER (PARTITION BY workbook_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT c.creator AS system_user_id, COUNT(DISTINCT c.workbook_id) AS workbooks,
       COUNT(DISTINCT c.workbook_id) FILTER (WHERE a.event_id IS NOT NULL AND a.system_user_id IS DISTINCT FROM c.creator) AS used_workbooks,
       COUNT(a.event_id) FILTER (WHERE a.system_user_id IS DISTINCT FROM c.creator) AS accesses,
       COUNT(a.event_id) FILTER (WHERE a.system_user_id = c.creator) AS own_accesses,
       COUNT(DISTINCT a.system_user_id) FILTER (WHERE a.system_user_id <> c.creator) AS users,
       MAX(a.event_time) FILTER (WHERE a.system_user_id IS DISTINCT FROM c.creator) AS last_access
FROM creators c LEFT JOIN access_rows a ON a.workbook_id = c.workbook_id
GROUP BY 1

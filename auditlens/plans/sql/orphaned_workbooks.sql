-- uses: access_rows, workbook_publications, users_daily
WITH creators AS (
  SELECT p.workbook_id, p.system_user_id AS creator_id FROM workbook_publications p
  QUALIFY ROW_NUMBER() OVER (PARTITION BY workbook_id ORDER BY created_at DESC, id DESC) = 1
),
licensed AS (SELECT DISTINCT system_user_id FROM users_daily WHERE view_date = DATE '2025-01-01'),
successors AS (
  SELECT workbook_id, system_user_id AS successor_id FROM workbook_publications
  WHERE system_user_id IN (SELECT system_user_id FROM licensed)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY workbook_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT c.workbook_id, c.creator_id,
       (SELECT MAX(view_date) FROM users_daily d WHERE d.system_user_id = c.creator_id) AS licensed_until,
       COUNT(*) AS accesses, COUNT(DISTINCT a.system_user_id) AS users, ANY_VALUE(s.successor_id) AS successor_id
FROM creators c
JOIN system_users u ON u.id = c.creator_id AND u.email IS NOT NULL
JOIN access_rows a ON a.workbook_id = c.workbook_id AND a.system_user_id IS DISTINCT FROM c.creator_id
                  AND a.event_date BETWEEN DATE '2024-10-03' AND DATE '2025-01-01'
LEFT JOIN successors s ON s.workbook_id = c.workbook_id
WHERE NOT EXISTS (SELECT 1 FROM licensed l WHERE l.system_user_id = c.creator_id)
GROUP BY c.workbook_id, c.creator_id

-- uses: access_rows
SELECT w.workbook_id,
       (SELECT name FROM hist_workbooks h WHERE h.workbook_id = w.workbook_id AND h.name IS NOT NULL
        ORDER BY h.id DESC LIMIT 1) AS name,
       (SELECT MAX(event_time) FROM access_rows a WHERE a.workbook_id = w.workbook_id) AS last_access,
       (SELECT COUNT(*) FROM access_rows a WHERE a.workbook_id = w.workbook_id) AS accesses
FROM (SELECT DISTINCT workbook_id FROM hist_workbooks) w
WHERE NOT EXISTS (SELECT 1 FROM access_rows a WHERE a.workbook_id = w.workbook_id AND a.event_date >= DATE '2024-10-01')

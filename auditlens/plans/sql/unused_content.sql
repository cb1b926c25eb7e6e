-- uses: content_map, access_rows
SELECT c.project_id, c.project_name, c.project_domain, c.project_level,
       (SELECT MAX(a.event_time) FROM access_rows a WHERE a.project_id = c.project_id) AS last_access
FROM content_map c
WHERE NOT EXISTS (SELECT 1 FROM access_rows a WHERE a.project_id = c.project_id AND a.event_date >= DATE '2024-10-01')

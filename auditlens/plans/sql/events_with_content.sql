-- uses: event_sessions, content_map
SELECT e.event_id, e.system_user_id, e.event_type, e.event_time, e.event_date, e.project_id, e.workbook_id,
       e.view_id, c.project_domain, c.project_sub_domain, c.project_level
FROM event_sessions e LEFT JOIN content_map c ON c.project_id = e.project_id

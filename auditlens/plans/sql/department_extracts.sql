-- uses: events_with_content
SELECT event_id, project_domain, system_user_id, event_type, event_time, event_date, project_id, workbook_id, view_id
FROM events_with_content WHERE project_domain IS NOT NULL

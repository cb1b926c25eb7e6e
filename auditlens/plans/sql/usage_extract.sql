-- uses: event_sessions, content_map, users_with_groups
SELECT e.event_id, e.event_time, e.event_date, e.event_type, e.session_id, e.system_user_id, e.user_id, e.user_email,
       e.actor_site_id, e.project_id, e.project_name, c.project_domain, c.project_sub_domain, e.workbook_id,
       e.workbook_name, e.view_id, e.view_name, e.datasource_hist_id, d.system_user_id IS NOT NULL AS licensed_that_day,
       COALESCE(d.departments, []) AS departments
FROM event_sessions e
LEFT JOIN content_map c ON c.project_id = e.project_id
LEFT JOIN (
  SELECT system_user_id, view_date, list_sort(COALESCE(list(DISTINCT group_domain) FILTER (WHERE group_domain IS NOT NULL), []))
           AS departments
  FROM users_with_groups GROUP BY 1, 2
) d ON d.system_user_id = e.system_user_id AND d.view_date = e.event_date

SELECT DISTINCT e.id, e.created_at, w.workbook_id, u.system_user_id
FROM historical_events e
JOIN hist_workbooks w ON w.id = e.hist_workbook_id
JOIN hist_users u ON u.id = e.hist_actor_user_id
WHERE e.historical_event_type_id = 10 AND COALESCE(e.hist_target_site_id, 5) = 5

SELECT CAST(date_trunc('month', e.created_at) AS DATE) AS month, hu.system_user_id, t.action_type,
       COUNT(*) AS events, COUNT(DISTINCT e.hist_target_user_id) AS targets,
       COUNT(*) FILTER (WHERE e.historical_event_type_id = 18) AS role_changes,
       COUNT(*) FILTER (WHERE e.historical_event_type_id IN (42, 43)) AS membership_changes
FROM (SELECT DISTINCT * FROM historical_events) e
JOIN historical_event_types t ON t.type_id = e.historical_event_type_id
  AND t.action_type IN ('Update', 'Create', 'Delete', 'Publish')
LEFT JOIN hist_users hu ON hu.id = e.hist_actor_user_id
GROUP BY 1, 2, 3

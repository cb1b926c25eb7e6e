SELECT CAST(date_trunc('month', e.created_at) AS DATE) AS month, e.historical_event_type_id AS type_id,
       t.name AS type_name, t.action_type, e.hist_target_site_id AS target_site_id,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE e.is_failure) AS failures,
       COUNT(DISTINCT e.hist_actor_user_id) AS actors
FROM (SELECT DISTINCT * FROM historical_events) e
LEFT JOIN historical_event_types t ON t.type_id = e.historical_event_type_id
GROUP BY 1, 2, 3, 4, 5

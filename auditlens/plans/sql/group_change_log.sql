SELECT event_id, change_time, change_date, update_type, user_email, system_user_id, user_id,
       group_name, group_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_email, group_name ORDER BY change_time, event_id) AS INTEGER) AS change_seq
FROM (
  SELECT e.id AS event_id, e.created_at AS change_time, CAST(e.created_at AS DATE) AS change_date,
         CASE WHEN e.historical_event_type_id = 42 THEN 'ADDED' ELSE 'REMOVED' END AS update_type,
         su.email AS user_email, hu.system_user_id, hu.user_id, hg.name AS group_name, hg.group_id
  FROM (SELECT DISTINCT id, created_at, historical_event_type_id, hist_target_user_id, hist_target_site_id,
               hist_group_id FROM historical_events) e
  JOIN hist_users hu ON hu.id = e.hist_target_user_id
  JOIN system_users su ON su.id = hu.system_user_id
  JOIN hist_groups hg ON hg.id = e.hist_group_id
  WHERE e.historical_event_type_id IN (42, 43) AND e.hist_target_site_id = 5
) x

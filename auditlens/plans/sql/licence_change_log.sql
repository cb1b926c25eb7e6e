SELECT event_id, change_time, change_date, licence_status, user_email, system_user_id, user_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_email ORDER BY change_time, event_id) AS INTEGER) AS change_seq
FROM (
  SELECT e.id AS event_id, e.created_at AS change_time, CAST(e.created_at AS DATE) AS change_date,
         CASE WHEN hu.site_role_id = 8 THEN 'Unlicenced' ELSE 'Licenced' END AS licence_status,
         su.email AS user_email, hu.system_user_id, hu.user_id
  FROM (SELECT DISTINCT id, created_at, historical_event_type_id, hist_target_user_id, hist_target_site_id
        FROM historical_events) e
  JOIN hist_users hu ON hu.id = e.hist_target_user_id AND hu.site_role_id IS NOT NULL
  JOIN system_users su ON su.id = hu.system_user_id
  WHERE e.historical_event_type_id = 18 AND e.hist_target_site_id = 5
) x

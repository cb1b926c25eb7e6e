-- uses: users_daily, access_rows, sessionized_events
SELECT l.system_user_id,
       COALESCE(a.accesses, 0) AS accesses, COALESCE(s.sessions, 0) AS sessions,
       COALESCE(a.active_days, 0) AS active_days, a.last_access, l.licensed_days
FROM (SELECT system_user_id, COUNT(DISTINCT view_date) AS licensed_days FROM users_daily GROUP BY 1) l
LEFT JOIN (SELECT system_user_id, COUNT(*) AS accesses, COUNT(DISTINCT event_date) AS active_days,
                  MAX(event_time) AS last_access FROM access_rows GROUP BY 1) a ON a.system_user_id = l.system_user_id
LEFT JOIN (SELECT system_user_id, COUNT(DISTINCT login_count) AS sessions FROM sessionized_events GROUP BY 1) s
  ON s.system_user_id = l.system_user_id

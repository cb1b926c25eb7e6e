-- uses: users_daily, access_rows, sessionized_events
SELECT l.view_date, l.system_user_id, COALESCE(a.n, 0) AS accesses, COALESCE(s.n, 0) AS sessions,
       COALESCE(a.n, 0) > 0 AS active
FROM (SELECT DISTINCT view_date, system_user_id FROM users_daily) l
LEFT JOIN (SELECT system_user_id, event_date, COUNT(*) AS n FROM access_rows GROUP BY 1, 2) a
  ON a.system_user_id = l.system_user_id AND a.event_date = l.view_date
LEFT JOIN (SELECT system_user_id, event_date, COUNT(DISTINCT login_count) AS n FROM sessionized_events GROUP BY 1, 2) s
  ON s.system_user_id = l.system_user_id AND s.event_date = l.view_date

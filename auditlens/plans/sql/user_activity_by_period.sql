-- uses: users_daily, sessionized_events
WITH kinds AS (SELECT unnest(['week', 'month', 'quarter']) AS period),
l AS (
  SELECT period, CAST(date_trunc(period, view_date) AS DATE) AS period_start, system_user_id,
         COUNT(DISTINCT view_date) AS licensed_days
  FROM users_daily, kinds GROUP BY 1, 2, 3
),
e AS (
  SELECT period, CAST(date_trunc(period, event_date) AS DATE) AS period_start, system_user_id,
         COUNT(*) FILTER (WHERE event_type_id BETWEEN 2 AND 7) AS accesses, COUNT(DISTINCT login_count) AS sessions,
         COUNT(DISTINCT event_date) FILTER (WHERE event_type_id BETWEEN 2 AND 7) AS active_days,
         MAX(event_time) FILTER (WHERE event_type_id BETWEEN 2 AND 7) AS last_access
  FROM sessionized_events, kinds GROUP BY 1, 2, 3
)
SELECT l.period, l.period_start, l.system_user_id, COALESCE(e.accesses, 0) AS accesses, COALESCE(e.sessions, 0) AS sessions,
       COALESCE(e.active_days, 0) AS active_days, e.last_access, l.licensed_days
FROM l LEFT JOIN e ON e.period = l.period AND e.period_start = l.period_start AND e.system_user_id = l.system_user_id

-- uses: event_sessions, users_daily
SELECT e.event_id, e.system_user_id, e.user_id, e.event_date, e.event_type,
       EXISTS (SELECT 1 FROM users_daily d WHERE d.system_user_id = e.system_user_id AND d.view_date = e.event_date)
         AS licensed_that_day
FROM event_sessions e

-- uses: users_daily, access_rows
SELECT t.user_email, t.system_user_id,
       (SELECT MAX(event_time) FROM access_rows a WHERE a.system_user_id = t.system_user_id) AS last_access,
       (SELECT COUNT(DISTINCT view_date) FROM users_daily d WHERE d.system_user_id = t.system_user_id) AS licensed_days
FROM (SELECT DISTINCT user_email, system_user_id FROM users_daily WHERE view_date = DATE '2025-01-01') t
WHERE NOT EXISTS (SELECT 1 FROM access_rows a WHERE a.system_user_id = t.system_user_id
                  AND a.event_date BETWEEN DATE '2024-10-03' AND DATE '2025-01-01')

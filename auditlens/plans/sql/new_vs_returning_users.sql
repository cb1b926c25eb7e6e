-- uses: access_rows
WITH a AS (SELECT *, CAST(date_trunc('week', event_date) AS DATE) AS week_start FROM access_rows),
f AS (SELECT system_user_id, MIN(week_start) AS first_week FROM a WHERE system_user_id IS NOT NULL GROUP BY 1)
SELECT w.week_start, w.active,
       (SELECT COUNT(*) FROM f WHERE f.first_week = w.week_start) AS new_users,
       w.active - (SELECT COUNT(*) FROM f WHERE f.first_week = w.week_start) AS returning,
       (SELECT COUNT(*) FROM a WHERE a.week_start = w.week_start AND a.system_user_id IS NULL) AS anonymous_accesses
FROM (SELECT week_start, COUNT(DISTINCT system_user_id) AS active FROM a WHERE system_user_id IS NOT NULL GROUP BY 1) w

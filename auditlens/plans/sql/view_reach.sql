-- uses: access_rows
WITH u AS (SELECT view_id, system_user_id, COUNT(DISTINCT event_date) AS days FROM access_rows
           WHERE view_id IS NOT NULL AND system_user_id IS NOT NULL GROUP BY 1, 2)
SELECT a.view_id, MIN(a.event_time) AS first_access, MAX(a.event_time) AS last_access, COUNT(*) AS accesses,
       COUNT(DISTINCT a.system_user_id) AS users,
       (SELECT COUNT(*) FROM u WHERE u.view_id = a.view_id AND u.days >= 2) AS repeat_users,
       CASE WHEN COUNT(DISTINCT a.system_user_id) > 0 THEN
         CAST((SELECT COUNT(*) FROM u WHERE u.view_id = a.view_id AND u.days >= 2) AS DOUBLE)
           / COUNT(DISTINCT a.system_user_id) END AS repeat_share
FROM access_rows a WHERE a.view_id IS NOT NULL GROUP BY a.view_id

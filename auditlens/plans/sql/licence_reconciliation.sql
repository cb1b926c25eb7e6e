-- uses: licence_change_log
SELECT u.id AS user_id, u.system_user_id,
       CASE WHEN u.site_role_id IS NULL THEN 'Unknown' WHEN u.site_role_id = 8 THEN 'Unlicenced' ELSE 'Licenced' END
         AS current_status,
       l.licence_status AS last_change_status, l.change_time AS last_change_time
FROM users u
JOIN (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY change_time DESC, event_id DESC) AS r
                     FROM licence_change_log) x WHERE r = 1) l ON l.user_id = u.id
WHERE u.site_id = 5
  AND (CASE WHEN u.site_role_id IS NULL THEN 'Unknown' WHEN u.site_role_id = 8 THEN 'Unlicenced' ELSE 'Licenced' END)
      <> l.licence_status

SELECT s.id AS system_user_id, s.email, lower(trim(s.email)) AS email_norm,
       CASE WHEN s.email IS NULL THEN 0 ELSE (SELECT COUNT(*) FROM system_users x WHERE x.email = s.email) END
         AS system_users_with_email,
       CASE WHEN s.email IS NULL THEN 0
            ELSE (SELECT COUNT(*) FROM system_users x WHERE lower(trim(x.email)) = lower(trim(s.email))) END
         AS system_users_with_norm,
       (SELECT COUNT(*) FROM users u WHERE u.system_user_id = s.id) AS accounts,
       (SELECT COUNT(DISTINCT site_id) FROM users u WHERE u.system_user_id = s.id) AS sites
FROM system_users s

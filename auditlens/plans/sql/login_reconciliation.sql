SELECT u.id AS user_id, u.login_at AS stored_login, g.logged_login,
       CASE WHEN u.login_at IS NULL AND g.logged_login IS NULL THEN 'match'
            WHEN g.logged_login IS NULL THEN 'no_event'
            WHEN u.login_at IS NULL THEN 'no_stored'
            WHEN u.login_at = g.logged_login THEN 'match'
            WHEN u.login_at > g.logged_login THEN 'stored_later'
            ELSE 'logged_later' END AS status
FROM users u
LEFT JOIN (SELECT hu.user_id, MAX(e.created_at) AS logged_login
           FROM (SELECT DISTINCT * FROM historical_events) e JOIN hist_users hu ON hu.id = e.hist_actor_user_id
           WHERE e.historical_event_type_id = 1 GROUP BY hu.user_id) g ON g.user_id = u.id

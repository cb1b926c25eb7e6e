-- uses: users_daily
SELECT user_email, system_user_id, user_id, MIN(view_date) AS valid_from, MAX(view_date) AS valid_to,
       CAST(MAX(view_date) - MIN(view_date) + 1 AS INTEGER) AS days
FROM (SELECT *, view_date - CAST(ROW_NUMBER() OVER (PARTITION BY user_email, system_user_id, user_id
                                                     ORDER BY view_date) AS INTEGER) AS island
      FROM users_daily) x
GROUP BY user_email, system_user_id, user_id, island

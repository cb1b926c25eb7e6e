-- uses: users_daily
WITH e AS (SELECT DISTINCT user_email, view_date FROM users_daily)
SELECT d.view_date, COUNT(DISTINCT d.user_email) AS licensed_emails, COUNT(DISTINCT d.user_id) AS licensed_accounts,
       (SELECT COUNT(*) FROM e t WHERE t.view_date = d.view_date
          AND NOT EXISTS (SELECT 1 FROM e y WHERE y.user_email = t.user_email AND y.view_date = d.view_date - 1)) AS granted,
       (SELECT COUNT(*) FROM e y WHERE y.view_date = d.view_date - 1
          AND NOT EXISTS (SELECT 1 FROM e t WHERE t.user_email = y.user_email AND t.view_date = d.view_date)) AS revoked
FROM users_daily d GROUP BY d.view_date

-- uses: access_rows
SELECT event_date, COUNT(*) AS accesses,
       COUNT(*) FILTER (WHERE access_kind = 'view') AS views,
       COUNT(*) FILTER (WHERE access_kind = 'export') AS exports,
       COUNT(*) FILTER (WHERE access_kind = 'subscription') AS subscriptions,
       COUNT(DISTINCT system_user_id) AS users
FROM access_rows GROUP BY event_date

-- uses: access_rows
WITH cells AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(1, 8) a(w), range(0, 24) b(h)),
a AS (SELECT isodow(event_time) AS weekday, hour(event_time) AS hour, access_kind, system_user_id FROM access_rows)
SELECT c.weekday, c.hour, COUNT(a.weekday) AS accesses,
       COUNT(*) FILTER (WHERE a.access_kind = 'subscription') AS subscriptions,
       COUNT(DISTINCT a.system_user_id) AS users
FROM cells c LEFT JOIN a ON a.weekday = c.weekday AND a.hour = c.hour
GROUP BY 1, 2

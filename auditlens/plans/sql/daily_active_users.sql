-- uses: access_rows
WITH a AS (SELECT DISTINCT system_user_id, event_date FROM access_rows WHERE system_user_id IS NOT NULL),
cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(
          CAST((SELECT MIN(created_at) FROM historical_events) AS DATE), DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
c AS (
  SELECT cal.day,
         (SELECT COUNT(*) FROM a WHERE a.event_date = cal.day) AS dau,
         (SELECT COUNT(DISTINCT system_user_id) FROM a WHERE a.event_date BETWEEN cal.day - 6 AND cal.day) AS wau,
         (SELECT COUNT(DISTINCT system_user_id) FROM a WHERE a.event_date BETWEEN cal.day - 27 AND cal.day) AS mau
  FROM cal
)
SELECT day, dau, wau, mau, CASE WHEN mau > 0 THEN CAST(dau AS DOUBLE) / mau END AS stickiness FROM c

-- uses: sessionize_by_user, sessionized_events
WITH e AS (
  SELECT s.*, x.workbook_id, x.event_type_id,
         ROW_NUMBER() OVER (PARTITION BY s.system_user_id, s.session_no ORDER BY s.event_time, s.event_id) AS n
  FROM sessionize_by_user s JOIN sessionized_events x ON x.event_id = s.event_id
),
f AS (
  SELECT system_user_id, session_no, MIN(event_time) FILTER (WHERE event_type = 'Login') AS login_time,
         MIN(n) FILTER (WHERE event_type_id IN (2, 3)) AS view_n, MIN(n) FILTER (WHERE event_type_id IN (4, 5, 6)) AS export_n
  FROM e GROUP BY 1, 2
)
SELECT f.system_user_id, f.session_no, f.login_time, v.event_time AS first_view_time, v.workbook_id AS view_workbook_id,
       x.event_time AS first_export_time, x.workbook_id AS export_workbook_id,
       CASE WHEN x.n IS NOT NULL THEN (SELECT COUNT(*) FROM e WHERE e.system_user_id = f.system_user_id
         AND e.session_no = f.session_no AND e.event_type_id IN (2, 3) AND e.n < f.export_n) END AS views_before_export,
       CAST(floor((epoch_us(v.event_time) - epoch_us(f.login_time)) / 1000000) AS BIGINT) AS seconds_to_view,
       CAST(floor((epoch_us(x.event_time) - epoch_us(f.login_time)) / 1000000) AS BIGINT) AS seconds_to_export
FROM f
LEFT JOIN e v ON v.system_user_id = f.system_user_id AND v.session_no = f.session_no AND v.n = f.view_n
LEFT JOIN e x ON x.system_user_id = f.system_user_id AND x.session_no = f.session_no AND x.n = f.export_n

-- uses: sessionize_by_user, sessionized_events
SELECT s.system_user_id, s.session_no, MIN(s.event_time) AS session_start, MAX(s.event_time) AS session_end,
       CAST((epoch_us(MAX(s.event_time)) - epoch_us(MIN(s.event_time))) // 1000000 AS BIGINT) AS duration_seconds,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE s.event_type = 'Login') AS logins,
       COUNT(*) FILTER (WHERE e.event_type_id IN (2, 3)) AS views,
       COUNT(DISTINCT e.workbook_id) AS distinct_workbooks
FROM sessionize_by_user s JOIN sessionized_events e ON e.event_id = s.event_id
GROUP BY 1, 2

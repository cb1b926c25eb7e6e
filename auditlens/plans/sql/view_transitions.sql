-- uses: sessionize_by_user, sessionized_events
WITH opened AS (
  SELECT s.system_user_id, s.session_no, s.event_time, s.event_id, e.view_id,
         LAG(e.view_id) OVER (PARTITION BY s.system_user_id, s.session_no ORDER BY s.event_time, s.event_id) AS previous
  FROM sessionize_by_user s JOIN sessionized_events e ON e.event_id = s.event_id
  WHERE e.event_type_id = 2 AND e.view_id IS NOT NULL
),
steps AS (
  SELECT system_user_id, session_no, view_id AS from_view_id,
         LEAD(view_id) OVER (PARTITION BY system_user_id, session_no ORDER BY event_time, event_id) AS to_view_id
  FROM opened WHERE view_id IS DISTINCT FROM previous
)
SELECT from_view_id, to_view_id, COUNT(*) AS transitions, COUNT(DISTINCT (system_user_id, session_no)) AS sessions,
       COUNT(DISTINCT system_user_id) AS users,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_view_id) AS share
FROM steps GROUP BY 1, 2

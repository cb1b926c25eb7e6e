-- uses: sessionized_events
WITH n AS (
  SELECT event_id, system_user_id, event_time, event_type,
         LAG(event_time) OVER (PARTITION BY system_user_id ORDER BY event_time, event_id) AS prev_event_time
  FROM sessionized_events WHERE system_user_id IS NOT NULL
),
c AS (
  SELECT *, CAST(COUNT(CASE WHEN event_type = 'Login' OR prev_event_time IS NULL
                                 OR event_time - prev_event_time > INTERVAL 30 MINUTE THEN 1 END)
                   OVER (PARTITION BY system_user_id ORDER BY event_time
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_no
  FROM n
)
SELECT event_id, system_user_id, event_time, event_type, prev_event_time, session_no,
       MIN(event_time) OVER (PARTITION BY system_user_id, session_no) AS session_start
FROM c

-- uses: session_summary
SELECT CASE WHEN duration_seconds = 0 THEN '0' WHEN duration_seconds < 60 THEN '1-59'
            WHEN duration_seconds < 300 THEN '60-299' WHEN duration_seconds < 900 THEN '300-899'
            WHEN duration_seconds < 1800 THEN '900-1799' WHEN duration_seconds < 3600 THEN '1800-3599'
            ELSE '3600+' END AS band,
       CASE WHEN system_user_id = 101 THEN 'service' ELSE 'person' END AS actor_kind,
       COUNT(*) AS sessions, CAST(SUM(events) AS BIGINT) AS events, SUM(events) / COUNT(*) AS mean_events
FROM session_summary GROUP BY 1, 2

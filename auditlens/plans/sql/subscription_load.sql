SELECT date_trunc('hour', created_at) AS hour_start,
       COUNT(*) FILTER (WHERE historical_event_type_id = 7) AS subscriptions,
       COUNT(*) FILTER (WHERE historical_event_type_id IN (5, 6)) AS exports,
       COUNT(*) FILTER (WHERE is_failure) AS failures,
       CAST(COALESCE(SUM(duration_in_ms), 0) AS BIGINT) AS total_ms
FROM (SELECT DISTINCT * FROM historical_events) e
WHERE historical_event_type_id IN (5, 6, 7)
GROUP BY 1

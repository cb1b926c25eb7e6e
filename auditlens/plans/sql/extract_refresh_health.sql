SELECT e.hist_datasource_id AS datasource_hist_id, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE t.name = 'Refresh Extract Failed' OR e.is_failure) AS failed_runs,
       MAX(e.created_at) AS last_run,
       MAX(e.created_at) FILTER (WHERE t.name = 'Refresh Extract Failed' OR e.is_failure) AS last_failure,
       CAST(quantile_disc(e.duration_in_ms, 0.5) AS BIGINT) AS median_ms
FROM (SELECT DISTINCT * FROM historical_events) e
JOIN historical_event_types t ON t.type_id = e.historical_event_type_id AND t.action_type = 'Refresh'
WHERE e.hist_datasource_id IS NOT NULL
GROUP BY 1

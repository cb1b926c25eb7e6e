SELECT v.view_id, COUNT(e.is_failure) AS attempts, COUNT(*) FILTER (WHERE e.is_failure) AS failures,
       CASE WHEN COUNT(e.is_failure) > 0
            THEN CAST(COUNT(*) FILTER (WHERE e.is_failure) AS DOUBLE) / COUNT(e.is_failure) END AS failure_rate
FROM (SELECT DISTINCT * FROM historical_events) e
JOIN hist_views v ON v.id = e.hist_view_id
WHERE e.historical_event_type_id BETWEEN 2 AND 7 AND (e.hist_target_site_id = 5 OR e.hist_target_site_id IS NULL)
GROUP BY v.view_id

WITH r AS (
  SELECT v.view_id, e.duration_in_ms AS d,
         ROW_NUMBER() OVER (PARTITION BY v.view_id ORDER BY e.duration_in_ms) AS k,
         COUNT(*) OVER (PARTITION BY v.view_id) AS n
  FROM (SELECT DISTINCT * FROM historical_events) e
  JOIN hist_views v ON v.id = e.hist_view_id
  WHERE e.historical_event_type_id = 2 AND (e.hist_target_site_id = 5 OR e.hist_target_site_id IS NULL)
    AND e.duration_in_ms IS NOT NULL
)
SELECT view_id, MAX(n) AS n,
       MAX(CASE WHEN k = CAST(ceil(n * 0.50) AS BIGINT) THEN d END) AS p50,
       MAX(CASE WHEN k = CAST(ceil(n * 0.90) AS BIGINT) THEN d END) AS p90,
       MAX(CASE WHEN k = CAST(ceil(n * 0.99) AS BIGINT) THEN d END) AS p99,
       MAX(d) AS max_ms
FROM r GROUP BY view_id

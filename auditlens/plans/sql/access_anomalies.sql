-- uses: access_rows, content_map
WITH c AS (SELECT c.project_domain, a.event_date AS day, COUNT(*) AS n
           FROM access_rows a JOIN content_map c ON c.project_id = a.project_id GROUP BY 1, 2),
cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(
          CAST((SELECT MIN(created_at) FROM historical_events) AS DATE), DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
g AS (SELECT dm.project_domain, cal.day, COALESCE(c.n, 0) AS accesses
      FROM (SELECT DISTINCT project_domain FROM c) dm CROSS JOIN cal
      LEFT JOIN c ON c.project_domain = dm.project_domain AND c.day = cal.day),
s AS (SELECT *, AVG(accesses) OVER w AS baseline_mean, STDDEV_SAMP(accesses) OVER w AS baseline_sd,
             COUNT(*) OVER w AS k
      FROM g WINDOW w AS (PARTITION BY project_domain ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT project_domain, day, accesses, baseline_mean, baseline_sd, (accesses - baseline_mean) / baseline_sd AS z
FROM s WHERE k = 28 AND baseline_sd > 0 AND accesses > baseline_mean + 3 * baseline_sd

WITH e AS (
  SELECT id, created_at,
         MAX(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM (SELECT DISTINCT id, created_at FROM historical_events) x
),
l AS (
  SELECT CAST(created_at AS DATE) AS event_date,
         CASE WHEN prior_max - created_at > INTERVAL 1 HOUR THEN epoch_us(prior_max) - epoch_us(created_at) END AS late_us
  FROM e
)
SELECT event_date, COUNT(*) AS n_rows, COUNT(late_us) AS late_rows,
       CAST(COALESCE(MAX(late_us) // 1000000, 0) AS BIGINT) AS max_lateness_seconds
FROM l GROUP BY event_date

-- uses: session_summary
WITH s AS (
  SELECT CAST(d.day AS DATE) AS day, GREATEST(session_start, d.day) AS opened, session_end AS closed
  FROM session_summary,
       unnest(generate_series(date_trunc('day', session_start)::TIMESTAMP, session_end, INTERVAL 1 DAY)) AS d(day)
),
n AS (
  SELECT a.day, a.opened AS at, COUNT(*) AS open
  FROM (SELECT DISTINCT day, opened FROM s) a JOIN s b ON b.day = a.day AND b.opened <= a.opened AND b.closed >= a.opened
  GROUP BY 1, 2
)
SELECT n.day, (SELECT COUNT(*) FROM s WHERE s.day = n.day) AS sessions, MAX(n.open) AS peak_sessions,
       arg_max(n.at, (n.open, -epoch_us(n.at))) AS peak_time
FROM n GROUP BY n.day

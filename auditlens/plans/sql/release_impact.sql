-- uses: access_rows
WITH p AS (
  SELECT DISTINCT e.id AS event_id, w.workbook_id, e.created_at AS published_at
  FROM historical_events e JOIN hist_workbooks w ON w.id = e.hist_workbook_id
  WHERE e.historical_event_type_id = 10 AND (e.hist_target_site_id = 5 OR e.hist_target_site_id IS NULL)
),
c AS (
  SELECT p.event_id,
         a.event_time < p.published_at AND a.event_time >= p.published_at - INTERVAL 28 DAY AS before,
         a.event_time > p.published_at AND a.event_time <= p.published_at + INTERVAL 28 DAY AS after,
         a.system_user_id,
         MIN(a.event_time) OVER (PARTITION BY p.event_id, a.system_user_id) > p.published_at AS is_new
  FROM p JOIN access_rows a ON a.workbook_id = p.workbook_id
)
SELECT p.event_id, p.workbook_id, p.published_at, COUNT(*) FILTER (WHERE c.before) AS accesses_before,
       COUNT(*) FILTER (WHERE c.after) AS accesses_after,
       COUNT(DISTINCT c.system_user_id) FILTER (WHERE c.before) AS users_before,
       COUNT(DISTINCT c.system_user_id) FILTER (WHERE c.after) AS users_after,
       COUNT(DISTINCT c.system_user_id) FILTER (WHERE c.after AND c.is_new) AS new_users,
       p.published_at - INTERVAL 28 DAY >= (SELECT MIN(created_at) FROM historical_events)
         AND p.published_at + INTERVAL 28 DAY <= (SELECT MAX(created_at) FROM historical_events) AS complete
FROM p LEFT JOIN c ON c.event_id = p.event_id
GROUP BY p.event_id, p.workbook_id, p.published_at

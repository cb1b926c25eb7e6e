WITH renamed AS (
  SELECT group_id FROM hist_groups WHERE name IS NOT NULL GROUP BY group_id HAVING COUNT(DISTINCT name) >= 2
),
ch AS (
  SELECT hg.group_id, hg.name, COUNT(*) AS changes, MIN(e.created_at) AS first_change, MAX(e.created_at) AS last_change
  FROM (SELECT DISTINCT * FROM historical_events) e JOIN hist_groups hg ON hg.id = e.hist_group_id
  WHERE e.historical_event_type_id IN (42, 43) GROUP BY 1, 2
)
SELECT p.group_id, p.name, g.name AS current_name, COALESCE(p.name = g.name, FALSE) AS is_current,
       COALESCE(ch.changes, 0) AS changes, ch.first_change, ch.last_change
FROM (SELECT DISTINCT group_id, name FROM hist_groups WHERE group_id IN (SELECT group_id FROM renamed)) p
LEFT JOIN site_groups g ON g.id = p.group_id
LEFT JOIN ch ON ch.group_id = p.group_id AND ch.name IS NOT DISTINCT FROM p.name

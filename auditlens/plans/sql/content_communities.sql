-- uses: workbook_co_usage
WITH RECURSIVE e AS (
  SELECT workbook_a AS s, workbook_b AS d FROM workbook_co_usage
  UNION SELECT workbook_b, workbook_a FROM workbook_co_usage
),
reach(node, other) USING KEY (node, other) AS (
  SELECT s, d FROM e UNION SELECT s, s FROM e
  UNION SELECT r.node, e.d FROM reach r JOIN e ON e.s = r.other
),
comp AS (SELECT node, MIN(other) AS component_id FROM reach GROUP BY node)
SELECT node AS workbook_id, component_id, COUNT(*) OVER (PARTITION BY component_id) AS component_size FROM comp

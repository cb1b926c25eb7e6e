WITH RECURSIVE tree(project_id, project_domain, project_sub_domain, project_name, project_level) AS (
  SELECT id, name, CAST(NULL AS VARCHAR), name, 1
  FROM projects WHERE site_id = 5 AND parent_project_id IS NULL
  UNION ALL
  SELECT p.id, t.project_domain, CASE WHEN t.project_level = 1 THEN p.name ELSE t.project_sub_domain END,
         p.name, t.project_level + 1
  FROM projects p JOIN tree t ON p.parent_project_id = t.project_id
  WHERE p.site_id = 5 AND t.project_level < 5
)
SELECT project_id, project_domain, project_sub_domain, project_name, CAST(project_level AS INTEGER) AS project_level
FROM tree

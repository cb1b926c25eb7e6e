WITH RECURSIVE tree(project_id, depth, root_id, root_name, path, site_id, same_site) AS (
  SELECT id, 1, id, name, name, site_id, TRUE FROM projects WHERE parent_project_id IS NULL
  UNION ALL
  SELECT p.id, t.depth + 1, t.root_id, t.root_name, t.path || ' / ' || p.name, p.site_id,
         t.same_site AND t.site_id = p.site_id
  FROM projects p JOIN tree t ON p.parent_project_id = t.project_id
)
SELECT project_id, CAST(depth AS INTEGER) AS depth, root_id, root_name, path, site_id, same_site FROM tree

-- uses: project_paths, access_rows
WITH RECURSIVE anc(project_id, owner_id) AS (
  SELECT project_id, project_id FROM project_paths
  UNION ALL
  SELECT a.project_id, p.parent_project_id FROM anc a JOIN projects p ON p.id = a.owner_id
  WHERE p.parent_project_id IS NOT NULL
)
SELECT pp.project_id,
       (SELECT COUNT(*) FROM access_rows r WHERE r.project_id = pp.project_id) AS own_accesses,
       (SELECT COUNT(*) FROM access_rows r JOIN anc ON anc.project_id = r.project_id WHERE anc.owner_id = pp.project_id)
         AS subtree_accesses,
       (SELECT COUNT(DISTINCT r.system_user_id) FROM access_rows r JOIN anc ON anc.project_id = r.project_id
        WHERE anc.owner_id = pp.project_id) AS subtree_users,
       (SELECT COUNT(*) FROM anc WHERE anc.owner_id = pp.project_id AND anc.project_id <> pp.project_id) AS descendants
FROM project_paths pp

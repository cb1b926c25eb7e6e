-- uses: access_rows, content_map
WITH a AS (SELECT r.*, c.project_domain FROM access_rows r JOIN content_map c ON c.project_id = r.project_id
           WHERE r.view_id IS NOT NULL),
v AS (SELECT project_domain, view_id, COUNT(*) AS accesses, COUNT(DISTINCT system_user_id) AS users FROM a GROUP BY 1, 2),
nm AS (SELECT project_domain, view_id, view_name FROM (
         SELECT project_domain, view_id, view_name,
                ROW_NUMBER() OVER (PARTITION BY project_domain, view_id ORDER BY COUNT(*) DESC, view_name) AS r
         FROM a WHERE view_name IS NOT NULL GROUP BY 1, 2, 3) x WHERE r = 1),
rk AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY project_domain ORDER BY accesses DESC, users DESC, view_id)
                      AS INTEGER) AS view_rank FROM v)
SELECT rk.project_domain, rk.view_rank, rk.view_id, nm.view_name, rk.accesses, rk.users
FROM rk LEFT JOIN nm ON nm.project_domain = rk.project_domain AND nm.view_id = rk.view_id
WHERE rk.view_rank <= 10

-- uses: access_rows
WITH a AS (SELECT DISTINCT workbook_id, system_user_id FROM access_rows
           WHERE workbook_id IS NOT NULL AND system_user_id IS NOT NULL),
n AS (SELECT workbook_id, COUNT(*) AS n FROM a GROUP BY 1)
SELECT x.workbook_id AS workbook_a, y.workbook_id AS workbook_b, na.n AS users_a, nb.n AS users_b,
       COUNT(*) AS common_users, CAST(COUNT(*) AS DOUBLE) / (na.n + nb.n - COUNT(*)) AS jaccard
FROM a x JOIN a y ON x.system_user_id = y.system_user_id AND x.workbook_id < y.workbook_id
JOIN n na ON na.workbook_id = x.workbook_id JOIN n nb ON nb.workbook_id = y.workbook_id
GROUP BY x.workbook_id, y.workbook_id, na.n, nb.n
HAVING COUNT(*) >= 3

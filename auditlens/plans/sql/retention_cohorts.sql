-- uses: access_rows
WITH m AS (SELECT DISTINCT system_user_id, CAST(date_trunc('month', event_date) AS DATE) AS month
           FROM access_rows WHERE system_user_id IS NOT NULL),
c AS (SELECT system_user_id, MIN(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT s.cohort_month, s.cohort_size, CAST(k AS INTEGER) AS months_after
      FROM s, range(0, date_diff('month', s.cohort_month, DATE '2024-12-01') + 1) r(k))
SELECT g.cohort_month, g.months_after, g.cohort_size,
       (SELECT COUNT(*) FROM c JOIN m ON m.system_user_id = c.system_user_id
        WHERE c.cohort_month = g.cohort_month AND m.month = g.cohort_month + to_months(g.months_after)) AS active,
       CAST((SELECT COUNT(*) FROM c JOIN m ON m.system_user_id = c.system_user_id
             WHERE c.cohort_month = g.cohort_month AND m.month = g.cohort_month + to_months(g.months_after))
            AS DOUBLE) / g.cohort_size AS retention
FROM g

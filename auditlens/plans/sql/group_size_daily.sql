-- uses: user_groups_daily
SELECT view_date, group_name, COUNT(DISTINCT user_email) AS members, COUNT(DISTINCT user_id) AS accounts,
       COUNT(DISTINCT group_id) AS group_ids
FROM user_groups_daily GROUP BY 1, 2

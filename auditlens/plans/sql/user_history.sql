-- uses: users_daily, user_directory
SELECT d.*, u.friendly_name, u.groups_count, u.user_create_date, u.user_update_date, u.user_last_login
FROM users_daily d LEFT JOIN user_directory u ON u.user_id = d.user_id

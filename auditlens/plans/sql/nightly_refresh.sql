-- uses: event_sessions, content_map, user_directory, users_daily, user_groups_daily, group_domain_map, group_history, user_history
SELECT 'event_sessions' AS dataset, COUNT(*) AS row_count FROM event_sessions
UNION ALL SELECT 'content_map', COUNT(*) FROM content_map
UNION ALL SELECT 'user_directory', COUNT(*) FROM user_directory
UNION ALL SELECT 'users_daily', COUNT(*) FROM users_daily
UNION ALL SELECT 'user_groups_daily', COUNT(*) FROM user_groups_daily
UNION ALL SELECT 'group_domain_map', COUNT(*) FROM group_domain_map
UNION ALL SELECT 'group_history', COUNT(*) FROM group_history
UNION ALL SELECT 'user_history', COUNT(*) FROM user_history

-- uses: event_sessions
SELECT e.event_id, e.system_user_id, e.event_type, e.event_time, e.event_date, s.name AS site_name, d.datasource_id,
       d.name AS datasource_name
FROM event_sessions e
LEFT JOIN hist_sites s ON s.id = e.actor_site_id
LEFT JOIN hist_datasources d ON d.id = e.datasource_hist_id

SELECT DISTINCT ON (user_id) user_id, install_date, acquisition_source, acquisition_campaign_id
FROM stage_events
WHERE event_type = 'session_start' AND install_date IS NOT NULL
ORDER BY user_id, event_timestamp, event_id

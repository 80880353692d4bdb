SELECT
    event_id, scd_id, session_id, client_id, event_time, event_name,
    user_versions.user_id AS current_user_id, utm_source
FROM loaded_events
JOIN user_versions USING (client_id)
WHERE valid_to IS NULL

WITH newer AS (
    SELECT session_id, user_id, client_id, event_id, event_time, event_name
    FROM staged
    WHERE coalesce(event_time > (SELECT max(event_time) FROM loaded_events), true)
)
FROM newer
UNION ALL BY NAME
FROM loaded_events ANTI JOIN newer USING (event_id)

SELECT
    s.session_id, s.user_id, s.client_id, s.event_id, s.event_time, s.event_name,
    CASE
        WHEN l.event_id IS NULL THEN 'added'
        WHEN (s.session_id, s.user_id, s.client_id, s.event_time, s.event_name) IS DISTINCT FROM
            (l.session_id, l.user_id, l.client_id, l.event_time, l.event_name) THEN 'replaced'
        ELSE 'kept'
    END AS outcome
FROM staged AS s
LEFT JOIN loaded_events AS l ON s.event_id = l.event_id
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM loaded_events ANTI JOIN staged USING (event_id)

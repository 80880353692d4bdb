SELECT event_id, log_offset, session_id, user_id, event_time, event_name, cart_total
FROM clean
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY log_offset) = 1

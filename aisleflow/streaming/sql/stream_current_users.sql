SELECT
    user_id, client_id, ip_address, device_category, os_browser, utm_source,
    min(event_time) OVER (PARTITION BY user_id) AS first_seen_at,
    event_time AS last_seen_at,
    count(*) OVER (PARTITION BY user_id) AS deliveries
FROM clean
WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, log_offset DESC) = 1

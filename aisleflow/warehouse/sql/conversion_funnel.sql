SELECT
    user_states.utm_source,
    count(DISTINCT session_id) AS total_sessions,
    count(DISTINCT session_id) FILTER (event_name = 'view_item') AS sessions_with_views,
    count(DISTINCT session_id) FILTER (event_name = 'add_to_cart') AS sessions_with_cart,
    count(DISTINCT session_id) FILTER (event_name = 'purchase') AS sessions_with_purchase
FROM staged
JOIN user_states USING (client_id)
GROUP BY ALL

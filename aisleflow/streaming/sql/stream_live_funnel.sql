SELECT
    event_time::DATE AS event_date,
    user_versions.utm_source,
    count(DISTINCT session_id) AS total_sessions,
    count(DISTINCT session_id) FILTER (event_name = 'view_item') AS sessions_with_views,
    count(DISTINCT session_id) FILTER (event_name = 'add_to_cart') AS sessions_with_cart,
    count(DISTINCT session_id) FILTER (event_name = 'purchase') AS sessions_with_purchase
FROM clean
JOIN user_versions USING (client_id)
WHERE session_id IS NOT NULL AND valid_to IS NULL
GROUP BY ALL

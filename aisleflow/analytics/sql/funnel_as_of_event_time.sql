WITH matched AS (
    SELECT session_id, event_name, scd_id IS NOT NULL AS has_version, utm_source
    FROM loaded_events AS e
    LEFT JOIN user_versions AS v
        ON e.user_id = v.user_id
        AND valid_from <= event_time AND event_time < coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY valid_from DESC) = 1
)
SELECT
    has_version,
    utm_source,
    count(DISTINCT session_id) AS total_sessions,
    count(DISTINCT session_id) FILTER (event_name = 'view_item') AS sessions_with_views,
    count(DISTINCT session_id) FILTER (event_name = 'add_to_cart') AS sessions_with_cart,
    count(DISTINCT session_id) FILTER (event_name = 'purchase') AS sessions_with_purchase
FROM matched
GROUP BY ALL

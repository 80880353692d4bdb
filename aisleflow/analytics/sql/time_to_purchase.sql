WITH waits AS (
    SELECT utm_source, device_category, bought_ms - event_timestamp AS wait
    FROM sessions
    JOIN (
        SELECT session_id, min(event_timestamp) AS bought_ms
        FROM staged
        WHERE event_name = 'purchase'
        GROUP BY ALL
    ) USING (session_id)
)
SELECT
    utm_source,
    device_category,
    count(*) AS sessions,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS p50_ms,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_ms,
    avg(wait) AS mean_ms
FROM waits
GROUP BY ALL

SELECT
    client_id,
    max(in_span) AS peak_events,
    first(event_time ORDER BY in_span DESC, event_time) AS peak_start,
    count(*) AS events,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (event_name = 'purchase') AS purchases
FROM (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY client_id ORDER BY event_timestamp
            RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING
        ) AS in_span
    FROM staged
    WHERE client_id IS NOT NULL
)
GROUP BY client_id
HAVING peak_events >= 30

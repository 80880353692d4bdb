SELECT
    event_time::DATE AS event_date,
    event_name,
    count(*) AS deliveries,
    count(DISTINCT event_id) AS events,
    count(DISTINCT session_id) AS sessions
FROM clean
WHERE event_date BETWEEN '2025-03-17' AND '2025-03-24'
GROUP BY ALL

WITH marked AS (
    SELECT
        *,
        coalesce(event_time > INTERVAL 30 MINUTE + lag(event_time) OVER (
            PARTITION BY client_id ORDER BY event_time
        ), true) AS starts_visit
    FROM clean
    WHERE client_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(starts_visit::INT) OVER (PARTITION BY client_id ORDER BY event_time) AS visit
    FROM marked
)
SELECT
    client_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS deliveries,
    count(*) FILTER (event_name = 'purchase') AS purchases
FROM numbered
GROUP BY client_id, visit
HAVING ended_at + INTERVAL 30 MINUTE <= (SELECT watermark FROM stream_end)

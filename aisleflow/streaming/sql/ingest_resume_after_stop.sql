WITH first_end AS (
    SELECT max(event_time) - INTERVAL 20 SECOND FROM deliveries WHERE arrived_at < '2025-03-24'
),
windows AS (
    SELECT date_trunc('minute', event_time) AS window_start, user_id, sum(cart_cents) AS cents
    FROM clean
    WHERE event_name = 'purchase'
        AND window_start + INTERVAL 1 MINUTE <= (SELECT watermark FROM stream_end)
        AND (
            arrived_at < '2025-03-24'
            OR coalesce(window_start + INTERVAL 1 MINUTE > (FROM first_end), true)
        )
    GROUP BY ALL
)
SELECT
    if(user_id IS NULL OR cart_total IS NULL, 'dead_letter', 'clean') AS lake,
    strftime(event_time, '%Y-%m-%d') AS event_date,
    count(*) AS row_count,
    sum(cart_cents) / 100 AS amount
FROM deliveries
GROUP BY ALL
UNION ALL
SELECT 'revenue', strftime(window_start, '%Y-%m-%d'), count(*), sum(cents) / 100
FROM windows
GROUP BY ALL

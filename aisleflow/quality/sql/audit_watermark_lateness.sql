WITH ordered AS (
    SELECT
        *,
        max(event_time) OVER (
            ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest
    FROM deliveries
),
judged AS (
    SELECT
        *,
        newest - to_seconds(delay_seconds) AS watermark,
        event_name = 'purchase' AND user_id IS NOT NULL AND cart_total IS NOT NULL
            AND date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark AS late
    FROM (SELECT *, unnest([0, 20, 60, 300, 3600]) AS delay_seconds FROM ordered)
)
SELECT
    delay_seconds,
    arrived_at::DATE AS arrival_date,
    count(*) AS deliveries,
    count(*) FILTER (event_time < watermark) AS behind_watermark,
    count(*) FILTER (late) AS late_purchases,
    sum(if(late, cart_cents, 0)) / 100 AS lost_revenue
FROM judged
GROUP BY ALL

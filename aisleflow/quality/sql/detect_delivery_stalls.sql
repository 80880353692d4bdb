WITH slots AS (
    SELECT
        event_name,
        time_bucket(INTERVAL 10 MINUTE, event_time) AS slot,
        count(*) AS deliveries,
        count(*) FILTER (delay_ms > 180000) AS held_back,
        max(arrived_at) AS cleared_at
    FROM deliveries
    WHERE delay_ms <= 365 * 86400000::BIGINT
    GROUP BY ALL
),
stalled AS (
    SELECT
        *,
        slot - lag(slot) OVER (PARTITION BY event_name ORDER BY slot) > INTERVAL 10 MINUTE AS opens
    FROM slots
    WHERE 2 * held_back > deliveries
)
SELECT
    event_name,
    min(slot) AS started_at,
    max(slot) + INTERVAL 10 MINUTE AS ended_at,
    sum(deliveries)::BIGINT AS deliveries,
    sum(held_back)::BIGINT AS held_back,
    max(cleared_at) AS cleared_at
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY event_name ORDER BY slot) AS stall
    FROM stalled
)
GROUP BY event_name, stall
HAVING sum(held_back) >= 5

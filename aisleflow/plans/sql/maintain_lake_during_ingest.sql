WITH early AS (
    FROM deliveries WHERE arrived_at < '2025-03-24'
),
early_clean AS (
    FROM clean WHERE arrived_at < '2025-03-24'
),
filled AS (
    SELECT
        dead.event_id,
        dead.event_time,
        coalesce(dead.user_id, donor.user_id) AS user_id,
        CASE
            WHEN dead.cart_total IS NOT NULL THEN dead.cart_cents
            WHEN dead.event_name <> 'add_to_cart' THEN donor.cart_cents
        END AS cart_cents
    FROM (FROM early ANTI JOIN early_clean USING (event_id)) AS dead
    LEFT JOIN early_clean AS donor
        ON donor.session_id = dead.session_id AND donor.event_timestamp <= dead.event_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY dead.log_offset ORDER BY donor.event_timestamp DESC, donor.log_offset DESC
    ) = 1
),
lake AS (
    FROM filled WHERE user_id IS NOT NULL AND cart_cents IS NOT NULL
    UNION ALL BY NAME
    FROM clean
)
SELECT
    event_time::DATE AS event_date,
    count(*) AS row_count,
    count(DISTINCT event_id) AS events,
    sum(cart_cents) / 100 AS amount
FROM lake
GROUP BY ALL

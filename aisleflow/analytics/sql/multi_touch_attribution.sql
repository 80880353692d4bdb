WITH touches AS (
    FROM staged QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY place) = 1
),
credited AS (
    SELECT
        touch.utm_source,
        purchase.cart_cents / 100 AS value,
        row_number() OVER (
            PARTITION BY purchase.event_id ORDER BY touch.event_time, touch.event_id
        ) AS number,
        count(*) OVER (PARTITION BY purchase.event_id) AS touch_count
    FROM (FROM staged WHERE event_name = 'purchase') AS purchase
    LEFT JOIN touches AS touch
        ON touch.user_id = purchase.user_id
        AND touch.event_time BETWEEN purchase.event_time - INTERVAL 7 DAY AND purchase.event_time
)
SELECT
    utm_source,
    sum(if(number = 1, value, 0)) AS first_touch_revenue,
    sum(if(number = touch_count, value, 0)) AS last_touch_revenue,
    sum(value / touch_count) AS linear_revenue
FROM credited
GROUP BY ALL

SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase_at) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT
        user_id,
        max(event_time) AS last_purchase_at,
        count(*) AS purchases,
        sum(cart_cents) / 100 AS spend
    FROM staged
    WHERE event_name = 'purchase'
    GROUP BY ALL
)

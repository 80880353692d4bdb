SELECT
    event_time::DATE AS event_date,
    count(*) AS deliveries,
    sum(cart_cents) / 100 AS raw_revenue,
    sum(if(copy_rank > 1, cart_cents, 0)) / 100 AS repeated_revenue,
    sum(if(copy_rank = 1 AND session_id IS NULL, cart_cents, 0)) / 100 AS sessionless_revenue,
    sum(if(copy_rank = 1 AND session_id IS NOT NULL, cart_cents, 0)) / 100 AS fact_revenue
FROM ranked_copies
WHERE event_name = 'purchase'
GROUP BY ALL

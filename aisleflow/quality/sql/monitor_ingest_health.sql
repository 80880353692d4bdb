SELECT
    date_trunc('hour', arrived_at) AS arrival_hour,
    count(*) AS deliveries,
    count(*) FILTER (user_id IS NULL) AS null_users,
    count(*) FILTER (cart_total IS NULL) AS null_carts,
    count(*) FILTER (user_id IS NULL OR cart_total IS NULL) AS dead_letters,
    dead_letters / count(*) AS dead_letter_share,
    count(*) FILTER (copy_number > 1) AS redeliveries,
    count(*) FILTER (event_timestamp <> first_timestamp) AS restamped
FROM (
    SELECT
        *,
        row_number() OVER copies AS copy_number,
        first_value(event_timestamp) OVER copies AS first_timestamp
    FROM shop_events
    WINDOW copies AS (PARTITION BY event_id ORDER BY log_offset)
)
GROUP BY arrival_hour

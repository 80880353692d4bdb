WITH followed AS (
    SELECT
        *,
        count(*) FILTER (event_name = 'purchase') OVER later AS later_purchases,
        count(*) FILTER (event_name = 'begin_checkout') OVER later AS later_checkouts
    FROM staged
    WINDOW later AS (PARTITION BY session_id ORDER BY place DESC)
)
SELECT
    session_id,
    arg_max(user_id, place) AS user_id,
    max(event_time) AS last_added_at,
    count(*) AS abandoned_adds,
    sum(line_cents) / 100 AS abandoned_value,
    arg_min(later_checkouts, place) > 0 AS reached_checkout
FROM followed
WHERE event_name = 'add_to_cart' AND later_purchases = 0
GROUP BY session_id

WITH additions AS (
    SELECT
        session_id, event_time AS added_at, event_time + INTERVAL 30 MINUTE AS due_at, user_id,
        cart_total
    FROM clean
    WHERE session_id IS NOT NULL AND event_name = 'add_to_cart'
    QUALIFY row_number() OVER (PARTITION BY session_id, event_time ORDER BY log_offset DESC) = 1
)
SELECT *
FROM additions
WHERE due_at < (SELECT watermark FROM stream_end) AND NOT EXISTS (
    FROM clean
    WHERE clean.session_id = additions.session_id AND event_time <= due_at AND (
        event_name = 'purchase' AND event_time >= added_at
        OR event_name = 'add_to_cart' AND event_time > added_at
    )
)

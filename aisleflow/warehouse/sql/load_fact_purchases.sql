WITH newer AS (
    SELECT
        session_id, event_id, user_id, transaction_id, product_id, quantity, cart_total,
        event_time, event_name
    FROM staged
    WHERE event_name = 'purchase'
        AND coalesce(event_time > (SELECT max(event_time) FROM loaded_purchases), true)
)
FROM newer
UNION ALL BY NAME
FROM loaded_purchases ANTI JOIN newer USING (event_id)

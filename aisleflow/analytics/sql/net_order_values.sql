SELECT
    event_id, session_id, user_id,
    row_number() OVER purchases AS purchase_number,
    cart_cents / 100 AS gross_value,
    (cart_cents - lag(cart_cents, 1, 0) OVER purchases) / 100 AS net_value
FROM staged
WHERE event_name = 'purchase'
WINDOW purchases AS (PARTITION BY session_id ORDER BY place)

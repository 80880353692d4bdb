SELECT
    event_id, session_id, event_time,
    cart_cents / 100 AS reported_cart_total,
    sum(if(event_name = 'add_to_cart', line_cents, 0))
        OVER (PARTITION BY session_id ORDER BY place) / 100 AS expected_cart_total,
    reported_cart_total = expected_cart_total AS agrees
FROM staged

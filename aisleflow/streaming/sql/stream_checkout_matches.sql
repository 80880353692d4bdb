SELECT
    checkout.log_offset AS checkout_offset,
    purchase.log_offset AS purchase_offset,
    session_id,
    checkout.event_time AS checkout_time,
    purchase.event_timestamp - checkout.event_timestamp AS wait_ms,
    purchase.cart_total
FROM clean AS checkout
JOIN clean AS purchase USING (session_id)
WHERE checkout.event_name = 'begin_checkout' AND purchase.event_name = 'purchase'
    AND wait_ms BETWEEN 0 AND 900000

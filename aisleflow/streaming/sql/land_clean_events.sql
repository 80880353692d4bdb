SELECT
    * EXCLUDE (log_offset, arrived_at),
    epoch_ms(event_timestamp) AS ts,
    strftime(ts, '%Y-%m-%d') AS event_date
FROM shop_events
WHERE user_id IS NOT NULL AND cart_total IS NOT NULL

SELECT
    * EXCLUDE (log_offset, arrived_at),
    strftime(epoch_ms(event_timestamp), '%Y-%m-%d') AS event_date
FROM shop_events
WHERE user_id IS NULL OR cart_total IS NULL

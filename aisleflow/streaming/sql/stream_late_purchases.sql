SELECT
    log_offset, event_id, user_id, event_time,
    date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
    CASE
        WHEN arrived_at >= '2025-03-24'
            THEN (SELECT max(event_time) FROM deliveries WHERE arrived_at < '2025-03-24')
        WHEN arrived_at >= '2025-03-10'
            THEN (SELECT max(event_time) FROM deliveries WHERE arrived_at < '2025-03-10')
    END - INTERVAL 20 SECOND AS watermark_time,
    cart_total
FROM clean
WHERE event_name = 'purchase' AND window_end <= watermark_time

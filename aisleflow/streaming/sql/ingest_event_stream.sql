SELECT
    if(user_id IS NULL OR cart_total IS NULL, 'dead_letter', 'clean') AS lake,
    strftime(event_time, '%Y-%m-%d') AS event_date,
    count(*) AS row_count,
    sum(cart_cents) / 100 AS amount
FROM deliveries
GROUP BY ALL
UNION ALL
SELECT 'revenue', event_date, count(*), round(sum(total_revenue), 2)
FROM minute_revenue
WHERE window_end <= (SELECT watermark FROM stream_end)
GROUP BY ALL

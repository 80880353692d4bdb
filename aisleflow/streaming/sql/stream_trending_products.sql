WITH windowed AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start,
        product_id
    FROM clean
    WHERE event_name = 'view_item' AND product_id <> ''
)
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT
        AS product_rank,
    product_id,
    count(*) AS views
FROM windowed
WHERE window_end <= (SELECT watermark FROM stream_end)
GROUP BY window_start, product_id
QUALIFY product_rank <= 5

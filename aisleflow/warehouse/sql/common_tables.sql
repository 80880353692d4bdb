-- Tables that the plain SQL statements share.
WITH deliveries AS (
    SELECT
        *,
        epoch_ms(event_timestamp) AS event_time,
        epoch_us(arrived_at) // 1000 - event_timestamp AS delay_ms,
        if(isfinite(cart_total), round(cart_total::DOUBLE * 100), 0)::BIGINT AS cart_cents,
        if(isfinite(price), round(price::DOUBLE * 100), 0)::BIGINT * coalesce(quantity, 0)
            AS line_cents
    FROM shop_events
),
stream_end AS (
    SELECT max(event_time) - INTERVAL 20 SECOND AS watermark FROM deliveries
),
clean AS (
    SELECT * FROM deliveries WHERE user_id IS NOT NULL AND cart_total IS NOT NULL
),
minute_revenue AS (
    SELECT
        date_trunc('minute', event_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        user_id,
        sum(cart_cents) / 100 AS total_revenue,
        strftime(window_start, '%Y-%m-%d') AS event_date
    FROM clean
    WHERE event_name = 'purchase'
    GROUP BY window_start, user_id
),
ranked_copies AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY event_id
            ORDER BY
                event_timestamp DESC, session_id DESC, client_id DESC, user_id DESC,
                ip_address DESC, device_category DESC, os_browser DESC, utm_source DESC,
                cart_total DESC, event_name DESC, page_url DESC, product_id DESC, category DESC,
                price DESC, quantity DESC, transaction_id DESC
        ) AS copy_rank
    FROM clean
),
staged AS (
    SELECT
        * REPLACE (
            nullif(product_id, '') AS product_id,
            nullif(category, '') AS category,
            nullif(transaction_id, '') AS transaction_id
        ),
        event_time::DATE AS event_date,
        row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS place
    FROM ranked_copies
    WHERE copy_rank = 1 AND session_id IS NOT NULL
),
-- The first event of each session, with the names of all its events in order.
sessions AS (
    SELECT *
    FROM staged
    JOIN (
        SELECT session_id, list(event_name ORDER BY place) AS actions FROM staged GROUP BY ALL
    ) USING (session_id)
    WHERE place = 1
),
user_states AS (
    SELECT user_id, client_id, ip_address, device_category, os_browser, utm_source
    FROM staged
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) = 1
),
product_states AS (
    SELECT product_id, category, price
    FROM staged
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, event_id DESC) = 1
)

SELECT
    session_id,
    first(user_id ORDER BY place) AS user_id,
    first(utm_source ORDER BY place) AS utm_source,
    first(device_category ORDER BY place) AS device_category,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS events,
    count(*) FILTER (event_name = 'view_item') AS views,
    count(*) FILTER (event_name = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    count(DISTINCT product_id) AS products,
    sum(if(event_name = 'purchase', cart_cents, 0)) / 100 AS revenue
FROM staged
GROUP BY session_id

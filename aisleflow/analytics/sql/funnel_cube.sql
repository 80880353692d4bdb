SELECT
    grouping(event_date, utm_source, device_category)::INT AS rolled_up,
    event_date AS session_date,
    utm_source,
    device_category,
    count(*) AS total_sessions,
    count(*) FILTER ('view_item' IN actions) AS sessions_with_views,
    count(*) FILTER ('add_to_cart' IN actions) AS sessions_with_cart,
    count(*) FILTER ('purchase' IN actions) AS sessions_with_purchase
FROM sessions
GROUP BY CUBE (event_date, utm_source, device_category)
HAVING count(*) > 0

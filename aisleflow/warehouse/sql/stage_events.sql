SELECT
    session_id, client_id, user_id, ip_address, device_category, os_browser, utm_source, event_id,
    event_time, event_name, page_url, product_id, category, price, quantity, cart_total,
    transaction_id, event_date
FROM staged

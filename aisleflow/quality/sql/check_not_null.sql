SELECT log_offset, column_name, event_id, event_name
FROM shop_events, unnest([
    if(session_id IS NULL, 'session_id', NULL),
    if(client_id IS NULL, 'client_id', NULL),
    if(user_id IS NULL, 'user_id', NULL),
    if(utm_source IS NULL, 'utm_source', NULL),
    if(cart_total IS NULL, 'cart_total', NULL),
    if(event_name = 'purchase' AND transaction_id IS NULL, 'transaction_id', NULL),
    if(event_name = 'purchase' AND product_id IS NULL, 'product_id', NULL),
    if(event_name = 'purchase' AND quantity IS NULL, 'quantity', NULL)
]) AS missing (column_name)
WHERE column_name IS NOT NULL

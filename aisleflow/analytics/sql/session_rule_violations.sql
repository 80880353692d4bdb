SELECT session_id, event_id, rule
FROM (
    SELECT *, lag(event_name) OVER (PARTITION BY session_id ORDER BY place) AS previous FROM staged
), unnest([
    if(place = 1 AND event_name <> 'page_view', 'bad_start', NULL),
    if(place > 1 AND (previous, event_name) NOT IN (
        ('page_view', 'view_item'), ('view_item', 'view_item'), ('view_item', 'add_to_cart'),
        ('add_to_cart', 'view_item'), ('add_to_cart', 'begin_checkout'),
        ('begin_checkout', 'purchase'), ('purchase', 'view_item')
    ), 'bad_transition', NULL),
    if(event_name = 'purchase' AND transaction_id IS NULL, 'missing_transaction', NULL),
    if(event_name <> 'purchase' AND transaction_id IS NOT NULL, 'stray_transaction', NULL),
    if(
        event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'purchase')
            AND product_id IS NULL,
        'missing_product', NULL
    )
]) AS rules (rule)
WHERE rule IS NOT NULL

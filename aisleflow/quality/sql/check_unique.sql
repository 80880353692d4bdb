SELECT *, count(*) AS row_count
FROM (
    SELECT 'shop_events' AS table_name, 'event_id' AS column_name, event_id AS repeated_value
    FROM shop_events
    UNION ALL
    SELECT 'loaded_purchases', 'transaction_id', transaction_id FROM loaded_purchases
    UNION ALL
    SELECT 'user_versions', 'client_id', client_id FROM user_versions WHERE valid_to IS NULL
)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

SELECT event_id, session_id, product_id, transaction_id, event_time
FROM staged
ANTI JOIN product_versions USING (product_id)
WHERE event_name = 'purchase' AND product_id IS NOT NULL

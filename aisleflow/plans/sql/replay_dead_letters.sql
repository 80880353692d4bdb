WITH filled AS (
    SELECT
        dead.log_offset,
        dead.event_id,
        coalesce(dead.user_id, donor.user_id) AS user_id,
        coalesce(dead.cart_total, if(dead.event_name = 'add_to_cart', NULL, donor.cart_total))
            AS cart_total
    FROM (FROM shop_events WHERE user_id IS NULL OR cart_total IS NULL) AS dead
    LEFT JOIN clean AS donor
        ON donor.session_id = dead.session_id AND donor.event_timestamp <= dead.event_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY dead.log_offset ORDER BY donor.event_timestamp DESC, donor.log_offset DESC
    ) = 1
)
SELECT
    *,
    CASE
        WHEN event_id IN (SELECT event_id FROM clean) THEN 'already_clean'
        WHEN user_id IS NOT NULL AND cart_total IS NOT NULL THEN 'repaired'
        ELSE 'unrepaired'
    END AS outcome
FROM filled

WITH compared AS (
    SELECT
        stored.*,
        state.product_id IS NOT NULL AS has_state,
        stored.category IS NOT DISTINCT FROM state.category
            AND stored.price IS NOT DISTINCT FROM state.price AS same
    FROM product_versions AS stored
    LEFT JOIN product_states AS state ON stored.product_id = state.product_id
)
SELECT
    scd_id, product_id, category, price, updated_at, valid_from,
    if(valid_to IS NULL AND has_state AND NOT same, TIMESTAMP '2025-04-07', valid_to) AS valid_to
FROM compared
UNION ALL
SELECT
    md5(product_id || '@2025-04-07 00:00:00'), product_id, category, price,
    TIMESTAMP '2025-04-07', TIMESTAMP '2025-04-07', NULL
FROM product_states
ANTI JOIN (FROM compared WHERE valid_to IS NULL AND same) USING (product_id)

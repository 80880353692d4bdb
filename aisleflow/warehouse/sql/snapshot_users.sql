WITH compared AS (
    SELECT
        stored.*,
        state.user_id IS NOT NULL AS has_state,
        stored.client_id IS NOT DISTINCT FROM state.client_id
            AND stored.ip_address IS NOT DISTINCT FROM state.ip_address
            AND stored.device_category IS NOT DISTINCT FROM state.device_category
            AND stored.os_browser IS NOT DISTINCT FROM state.os_browser
            AND stored.utm_source IS NOT DISTINCT FROM state.utm_source AS same
    FROM user_versions AS stored
    LEFT JOIN user_states AS state ON stored.user_id = state.user_id
)
SELECT
    scd_id, client_id, user_id, ip_address, device_category, os_browser, utm_source, updated_at,
    valid_from,
    if(valid_to IS NULL AND has_state AND NOT same, TIMESTAMP '2025-04-07', valid_to) AS valid_to
FROM compared
UNION ALL
SELECT
    md5(user_id || '@2025-04-07 00:00:00'), client_id, user_id, ip_address, device_category,
    os_browser, utm_source, TIMESTAMP '2025-04-07', TIMESTAMP '2025-04-07', NULL
FROM user_states
ANTI JOIN (FROM compared WHERE valid_to IS NULL AND same) USING (user_id)

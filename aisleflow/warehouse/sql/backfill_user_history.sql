WITH runs AS (
    SELECT
        user_id, client_id, ip_address, device_category, os_browser, utm_source,
        time_bucket(INTERVAL 30 MINUTE, event_time) + INTERVAL 30 MINUTE AS valid_from,
        [client_id, ip_address, device_category, os_browser, utm_source] AS state
    FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY user_id, valid_from ORDER BY event_time DESC, event_id DESC
    ) = 1
),
changes AS (
    FROM runs
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT
    * EXCLUDE (state),
    lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
FROM changes

WITH erased AS (
    SELECT user_id FROM erasure_requests WHERE user_id <> '' AND requested_at < '2025-04-07'
),
erased_sessions AS (
    SELECT session_id FROM deliveries WHERE user_id IN (FROM erased) AND session_id <> ''
),
stored(table_name, row_time, user_id, session_id) AS (
    SELECT
        if(user_id IS NULL OR cart_total IS NULL, 'dead_letter', 'clean'),
        event_time, user_id, session_id
    FROM deliveries
    UNION ALL SELECT 'revenue', window_start, user_id, NULL FROM revenue_archive
    UNION ALL SELECT 'dim_user', valid_from, user_id, NULL FROM user_versions
    UNION ALL SELECT 'fact_events', event_time, user_id, NULL FROM loaded_events
    UNION ALL SELECT 'fact_purchases', event_time, user_id, NULL FROM loaded_purchases
),
judged AS (
    SELECT
        *,
        if(user_id IS NULL, session_id IN (FROM erased_sessions), user_id IN (FROM erased))
            IS TRUE AS goes
    FROM stored
)
SELECT
    table_name,
    row_time::DATE AS row_date,
    count(*) AS rows_before,
    count(*) FILTER (goes) AS rows_erased,
    count(*) FILTER (NOT goes) AS rows_after,
    count(DISTINCT user_id) FILTER (NOT goes) AS users_after
FROM judged
GROUP BY ALL

WITH stored(lake, event_date, stored_at) AS (
    SELECT
        if(user_id IS NULL OR cart_total IS NULL, 'dead_letter', 'clean'),
        event_time::DATE, arrived_at
    FROM deliveries
    UNION ALL SELECT 'revenue', window_start::DATE, window_end FROM revenue_archive
),
met AS (
    SELECT DATE '2025-04-07' AS run_date, * FROM stored
    UNION ALL
    SELECT DATE '2027-04-07', * FROM stored WHERE stored_at > DATE '2025-04-07' - 750
)
SELECT
    run_date,
    lake,
    event_date,
    CASE
        WHEN stored_at <= run_date - 750 THEN 'expired'
        WHEN stored_at <= run_date - 90 THEN 'archive'
        WHEN stored_at <= run_date - 30 THEN 'infrequent'
        ELSE 'standard'
    END AS tier,
    count(*) AS row_count,
    count(*) FILTER (stored_at > run_date - 750) AS rows_left
FROM met
GROUP BY ALL

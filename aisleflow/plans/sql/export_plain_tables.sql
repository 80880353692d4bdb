WITH facts AS (
    SELECT user_id, event_time FROM staged
    UNION ALL
    SELECT user_id, event_time FROM loaded_events ANTI JOIN staged USING (event_id)
),
exported AS (
    SELECT 'clean' AS table_name, event_time::DATE AS event_date, user_id, event_time FROM clean
    UNION ALL
    SELECT 'fact_events', event_time::DATE, user_id, event_time FROM facts
    UNION ALL
    SELECT
        'revenue',
        if(regexp_full_match(event_date, '\d{4}-\d\d-\d\d'), try_cast(event_date AS DATE), NULL),
        user_id,
        window_start
    FROM revenue_archive
)
SELECT
    table_name,
    event_date,
    count(*) AS row_count,
    count(DISTINCT user_id) AS users,
    max(event_time) AS newest_time
FROM exported
GROUP BY ALL

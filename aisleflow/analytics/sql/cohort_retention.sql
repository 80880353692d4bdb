WITH known AS (
    SELECT user_id, event_time, event_name FROM staged
    UNION ALL
    SELECT user_id, event_time, event_name FROM loaded_events ANTI JOIN staged USING (event_id)
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (
        SELECT user_id, date_trunc('week', min(event_time))::DATE AS cohort_week
        FROM known
        GROUP BY ALL
    )
)
SELECT
    cohort_week,
    ((event_time::DATE - cohort_week) // 7)::INT AS week_number,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_name = 'purchase') AS buyers,
    active_users / cohort_users AS retention
FROM known
JOIN members USING (user_id)
GROUP BY cohort_week, week_number, cohort_users

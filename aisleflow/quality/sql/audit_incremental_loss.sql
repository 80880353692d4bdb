WITH loadable AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, arrived_at) + INTERVAL 30 MINUTE AS run_time
    FROM clean
    WHERE session_id IS NOT NULL
),
marked AS (
    SELECT
        *,
        max(event_time) OVER (
            ORDER BY run_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
        ) AS mark_time
    FROM loadable
)
SELECT event_id, event_name, event_time, run_time, mark_time
FROM marked
QUALIFY bool_and(coalesce(event_time <= mark_time, false)) OVER (PARTITION BY event_id)
    AND row_number() OVER (PARTITION BY event_id ORDER BY log_offset) = 1

WITH windows AS (
    SELECT
        window_start,
        user_id,
        max(if(isfinite(total_revenue), round(total_revenue::DOUBLE * 100), 0)) AS cents
    FROM revenue_archive
    WHERE user_id IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT window_start::DATE AS day, sum(cents) AS cents, count(DISTINCT user_id) AS buyers
    FROM windows
    GROUP BY ALL
)
SELECT
    day AS revenue_date,
    cents / 100 AS revenue,
    buyers,
    (SELECT sum(cents) FROM days AS other WHERE days.day - other.day BETWEEN 0 AND 6) / 100
        AS revenue_7d,
    (cents - (SELECT cents FROM days AS other WHERE days.day - other.day = 7)) / 100 AS week_change
FROM days

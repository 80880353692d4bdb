-- A session is spelled as digits, one per funnel action, and matched against 1.*2.*3 and so on.
WITH spelled AS (
    SELECT
        utm_source,
        ['page_view', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase'] AS steps,
        array_to_string([coalesce(list_position(steps, name), 0) FOR name IN actions], '')
            AS digits,
        unnest([1, 2, 3, 4, 5]) AS step
    FROM sessions
),
counted AS (
    SELECT
        utm_source,
        step,
        steps[step] AS step_name,
        count(*) FILTER (digits LIKE '%1%2%3%4%5%'[:2 * step + 1]) AS sessions
    FROM spelled
    GROUP BY ALL
)
SELECT
    *,
    sessions / nullif(lag(sessions) OVER (PARTITION BY utm_source ORDER BY step), 0) AS step_rate
FROM counted

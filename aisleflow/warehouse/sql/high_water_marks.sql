WITH stored AS (
    SELECT 'fact_events' AS table_name, event_id, event_time FROM loaded_events
    UNION ALL
    SELECT 'fact_purchases', event_id, event_time FROM loaded_purchases
),
compared AS (
    SELECT 'fact_events' AS table_name, event_id, event_time FROM staged
    UNION ALL
    SELECT 'fact_purchases', event_id, event_time FROM staged WHERE event_name = 'purchase'
),
marks AS (
    SELECT table_name, count(event_id) AS stored_rows, max(event_time) AS high_water_mark
    FROM (VALUES ('fact_events'), ('fact_purchases')) AS names (table_name)
    LEFT JOIN stored USING (table_name)
    GROUP BY ALL
)
SELECT
    m.*,
    count(c.event_id) FILTER (coalesce(c.event_time > high_water_mark, true)) AS newer_rows,
    count(*) FILTER (c.event_time <= high_water_mark AND s.event_id IS NOT NULL) AS known_rows,
    count(*) FILTER (c.event_time <= high_water_mark AND s.event_id IS NULL) AS missed_rows
FROM marks AS m
LEFT JOIN compared AS c ON c.table_name = m.table_name
LEFT JOIN stored AS s ON s.table_name = c.table_name AND s.event_id = c.event_id
GROUP BY ALL

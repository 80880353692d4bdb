SELECT
    column_name,
    spelling,
    count(*) AS row_count,
    first_value(spelling) OVER commonest_first AS usual_spelling,
    first_value(count(*)) OVER commonest_first AS usual_row_count
FROM (SELECT utm_source, device_category, os_browser, category, event_name FROM shop_events)
UNPIVOT (
    spelling FOR column_name IN (utm_source, device_category, os_browser, category, event_name)
)
GROUP BY column_name, spelling
WINDOW commonest_first AS (
    PARTITION BY column_name, nfc_normalize(lower(trim(spelling, ' ')))
    ORDER BY count(*) DESC, spelling
)
QUALIFY spelling <> usual_spelling

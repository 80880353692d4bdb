SELECT * REPLACE (
    if(regexp_full_match(event_date, '\d{4}-\d\d-\d\d'), try_cast(event_date AS DATE), NULL)
        AS event_date
)
FROM revenue_archive
WHERE user_id IS NOT NULL

SELECT
    window_start,
    window_end,
    user_id,
    max(total_revenue)::DOUBLE AS total_revenue,
    -- A folder name cannot tell empty text from null.
    nullif(event_date, '') AS event_date
FROM revenue_archive
GROUP BY ALL

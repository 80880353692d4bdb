WITH addresses AS (
    SELECT
        actions,
        split_part(page_url, '#', 1) AS address,
        if(contains(address, '?'), address[strpos(address, '?') + 1:], '') AS parameters
    FROM sessions
)
SELECT
    nullif(split_part(address, '?', 1), '') AS landing_page,
    nullif([
        piece[14:] FOR piece IN string_split(parameters, '&') IF starts_with(piece, 'utm_campaign=')
    ][1], '') AS campaign,
    count(*) AS sessions,
    count(*) FILTER (len(actions) = 1) AS bounces,
    count(*) FILTER ('purchase' IN actions) AS buying_sessions
FROM addresses
GROUP BY ALL

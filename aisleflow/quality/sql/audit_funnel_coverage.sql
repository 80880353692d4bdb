WITH credits AS (
    SELECT DISTINCT session_id, user_states.utm_source AS credited
    FROM staged
    JOIN user_states USING (client_id)
),
counted AS (
    SELECT
        utm_source,
        count(credits.session_id) AS times,
        count(credits.session_id) FILTER (credited IS NOT DISTINCT FROM utm_source) AS own
    FROM sessions
    LEFT JOIN credits ON credits.session_id = sessions.session_id
    GROUP BY sessions.session_id, utm_source
)
SELECT
    utm_source,
    count(*) AS sessions,
    count(*) FILTER (own > 0) AS under_own_source,
    count(*) FILTER (own = 0 AND times > 0) AS moved,
    count(*) FILTER (times = 0) AS left_out,
    count(*) FILTER (times > 1) AS counted_repeatedly
FROM counted
GROUP BY utm_source

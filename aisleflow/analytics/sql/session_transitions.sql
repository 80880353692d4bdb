SELECT *, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share
FROM (
    SELECT
        event_name AS from_event,
        lead(event_name, 1, 'drop') OVER (PARTITION BY session_id ORDER BY place) AS to_event
    FROM staged
)
GROUP BY from_event, to_event

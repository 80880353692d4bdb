WITH steps AS (
    FROM staged
    QUALIFY event_name IS DISTINCT FROM
        lag(event_name) OVER (PARTITION BY session_id ORDER BY place)
),
paths AS (
    SELECT
        first(utm_source ORDER BY place) AS utm_source,
        string_agg(event_name, '>' ORDER BY place) AS path
    FROM steps
    GROUP BY session_id
)
SELECT
    utm_source,
    (row_number() OVER (PARTITION BY utm_source ORDER BY count(*) DESC, path))::INT AS path_rank,
    path,
    count(*) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY utm_source) AS share
FROM paths
GROUP BY utm_source, path
QUALIFY path_rank <= 20

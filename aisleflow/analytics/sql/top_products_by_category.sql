WITH counted AS (
    SELECT
        product_id,
        count(DISTINCT session_id) FILTER (event_name = 'view_item') AS viewing_sessions,
        count(DISTINCT session_id) FILTER (event_name = 'add_to_cart') AS carting_sessions,
        count(DISTINCT session_id) FILTER (event_name = 'purchase') AS buying_sessions
    FROM staged
    GROUP BY ALL
)
SELECT
    category,
    (row_number() OVER (
        PARTITION BY category ORDER BY buying_sessions DESC, carting_sessions DESC, product_id
    ))::INT AS product_rank,
    counted.*,
    buying_sessions / nullif(viewing_sessions, 0) AS conversion
FROM counted
JOIN product_states USING (product_id)
QUALIFY product_rank <= 10

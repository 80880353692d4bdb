WITH runs AS (
    SELECT
        product_id, category, price,
        time_bucket(INTERVAL 30 MINUTE, event_time) + INTERVAL 30 MINUTE AS valid_from
    FROM staged
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, valid_from ORDER BY event_time DESC, event_id DESC
    ) = 1
),
changes AS (
    FROM runs
    QUALIFY (category, price) IS DISTINCT FROM
        lag((category, price)) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
FROM changes

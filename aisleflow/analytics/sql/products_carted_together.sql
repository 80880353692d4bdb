WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT session_id, product_id
        FROM staged
        WHERE event_name = 'add_to_cart' AND product_id IS NOT NULL
    )
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS baskets_both,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) / a.baskets AS confidence,
    count(*) * (SELECT count(DISTINCT session_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a
JOIN members AS b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2

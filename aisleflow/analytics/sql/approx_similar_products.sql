WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS audience
    FROM (
        SELECT DISTINCT session_id, product_id
        FROM staged
        WHERE event_name = 'view_item' AND product_id IS NOT NULL
    )
    QUALIFY audience >= 5
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM members AS a
JOIN members AS b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.audience, b.audience
HAVING jaccard >= 0.2

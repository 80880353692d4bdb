SELECT
    event_id, p.product_id, event_time, scd_id, category,
    price AS listed_price,
    price::DOUBLE * quantity AS listed_value
FROM loaded_purchases AS p
LEFT JOIN product_versions AS v
    ON p.product_id = v.product_id
    AND valid_from <= event_time AND event_time < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY valid_from DESC) = 1

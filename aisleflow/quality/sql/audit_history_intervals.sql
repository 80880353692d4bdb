WITH versions AS (
    SELECT 'dim_user' AS table_name, scd_id, user_id AS key_value, valid_from, valid_to
    FROM user_versions
    UNION ALL
    SELECT 'dim_products', scd_id, product_id, valid_from, valid_to FROM product_versions
),
linked AS (
    SELECT
        *,
        lead(valid_from) OVER (PARTITION BY table_name, key_value ORDER BY valid_from) AS next_from,
        bool_or(valid_to IS NULL) OVER (PARTITION BY table_name, key_value) AS has_open
    FROM versions
)
SELECT table_name, scd_id, key_value, issue
FROM linked, unnest([
    if(valid_to < next_from, 'gap', NULL),
    if(next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from), 'overlap', NULL),
    if(valid_to <= valid_from, 'empty_interval', NULL),
    if(next_from IS NULL AND NOT has_open, 'no_open_version', NULL)
]) AS issues (issue)
WHERE issue IS NOT NULL

WITH lookups AS (
    SELECT action_date, 'user' AS lookup_name, user_id AS id,
        user_id IN (SELECT user_id FROM user_info) AS is_known
    FROM user_visit_action
    UNION ALL
    SELECT action_date, 'city', city_id, city_id IN (SELECT city_id FROM city_info)
    FROM user_visit_action
    UNION ALL
    SELECT action_date, 'product', click_product_id,
        click_product_id IN (SELECT product_id FROM product_info)
    FROM user_visit_action
)
SELECT
    action_date, lookup_name,
    count(*) FILTER (id IS NULL) AS null_rows,
    count(id) FILTER (is_known) AS matched_rows,
    count(id) FILTER (NOT is_known) AS unknown_rows,
    count(DISTINCT id) FILTER (NOT is_known) AS unknown_ids
FROM lookups
GROUP BY action_date, lookup_name

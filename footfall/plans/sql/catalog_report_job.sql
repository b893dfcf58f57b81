SELECT
    action_date,
    count(*) AS action_count,
    count(DISTINCT session_id) AS session_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM user_info)) AS registered_users,
    count(*) FILTER (search_keyword <> '') AS search_count,
    count(*) FILTER (click_product_id IN (SELECT product_id FROM product_info)) AS click_count,
    count(order_product_ids) AS order_count,
    count(pay_product_ids) AS pay_count,
    count(DISTINCT user_id) FILTER (pay_product_ids IS NOT NULL) AS payer_count
FROM user_visit_action
GROUP BY action_date

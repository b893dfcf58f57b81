WITH
used AS (SELECT * FROM actions WHERE ts IS NOT NULL),
favourites AS (
    SELECT user_id, click_category_id AS top_category_id
    FROM used
    WHERE click_category_id IS NOT NULL
    GROUP BY user_id, click_category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
)
SELECT
    u.user_id,
    count(DISTINCT session_id) AS session_count,
    count(DISTINCT ts::DATE) AS active_days,
    max(ts) AS last_time,
    count(*) FILTER (search_keyword <> '') AS search_count,
    count(click_product_id) AS click_count,
    count(order_product_ids) AS order_count,
    count(pay_product_ids) AS pay_count,
    top_category_id,
    (SELECT count(*) FROM clicks WHERE clicks.user_id = u.user_id) AS ad_clicks,
    u.user_id IN (SELECT user_id FROM ad_blacklist) AS is_listed
FROM users AS u LEFT JOIN used USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY u.user_id, top_category_id

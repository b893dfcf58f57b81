SELECT message_id, ts AS pay_time, c.user_id, ad_id, click_time
FROM clicks AS c
JOIN (SELECT DISTINCT user_id, ts FROM actions WHERE pay_product_ids IS NOT NULL) AS p
    ON p.user_id = c.user_id AND ts BETWEEN click_time AND click_time + INTERVAL 60 MINUTES

WITH credited AS (
    SELECT p.user_id, c.ad_id
    FROM (SELECT DISTINCT user_id, ts FROM actions WHERE pay_product_ids IS NOT NULL) AS p
    JOIN allowed_clicks AS c
        ON c.user_id = p.user_id AND click_time BETWEEN ts - INTERVAL 24 HOURS AND ts
    QUALIFY row_number() OVER (
        PARTITION BY p.user_id, ts ORDER BY click_time DESC, message_id DESC
    ) = 1
)
SELECT ad_id, click_count, count(user_id) AS pay_count, count(DISTINCT user_id) AS payer_count
FROM (SELECT ad_id, count(*) AS click_count FROM allowed_clicks GROUP BY ad_id)
LEFT JOIN credited USING (ad_id)
GROUP BY ad_id, click_count

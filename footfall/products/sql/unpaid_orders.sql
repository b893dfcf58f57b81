WITH
used AS (SELECT * FROM actions WHERE user_id IS NOT NULL AND ts IS NOT NULL),
ordered AS (
    SELECT DISTINCT user_id, ts AS order_time, unnest(order_products) AS product_id FROM used
),
paid AS (SELECT user_id, ts, unnest(pay_products) AS product_id FROM used)
SELECT o.*, order_time + INTERVAL 24 HOURS > (SELECT max(ts) FROM used) AS still_open
FROM ordered AS o
ANTI JOIN paid AS p
    ON p.user_id = o.user_id AND p.product_id = o.product_id
    AND p.ts BETWEEN order_time AND order_time + INTERVAL 24 HOURS

WITH mentions AS (
    SELECT click_product_id AS product_id, 'click' AS stage
    FROM actions WHERE click_product_id IS NOT NULL
    UNION ALL SELECT unnest(order_products), 'order' FROM actions
    UNION ALL SELECT unnest(pay_products), 'pay' FROM actions
)
SELECT
    product_id, product_name, product_status,
    count(*) FILTER (stage = 'click') AS click_count,
    count(*) FILTER (stage = 'order') AS order_count,
    count(*) FILTER (stage = 'pay') AS pay_count,
    coalesce((200 * pay_count + order_count) // nullif(2 * order_count, 0), 0) / 100 AS pay_rate
FROM mentions LEFT JOIN products USING (product_id)
GROUP BY product_id, product_name, product_status

SELECT
    category_id,
    count(*) FILTER (stage = 'click') AS click_count,
    count(*) FILTER (stage = 'order') AS order_count,
    count(*) FILTER (stage = 'pay') AS pay_count
FROM category_mentions
GROUP BY category_id

WITH
used AS (SELECT * FROM actions WHERE user_id IS NOT NULL AND ts IS NOT NULL),
items AS (SELECT DISTINCT user_id, ts, unnest(pay_products) FROM used),
buyers AS (
    SELECT
        user_id,
        date_diff('day', max(ts)::DATE, (SELECT max(ts)::DATE FROM used))::INT AS recency_days,
        count(DISTINCT ts) AS pay_count,
        (SELECT count(*) FROM items WHERE items.user_id = used.user_id) AS item_count
    FROM used
    WHERE pay_product_ids IS NOT NULL
    GROUP BY user_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY pay_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY item_count) - 1) // count(*) OVER ())::INT AS volume_score
FROM buyers

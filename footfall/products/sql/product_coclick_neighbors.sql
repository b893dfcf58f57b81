WITH clicked AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS reach
    FROM (
        SELECT DISTINCT session_id, click_product_id AS product_id
        FROM user_visit_action
        WHERE session_id IS NOT NULL AND click_product_id IS NOT NULL
    )
)
SELECT
    a.product_id,
    b.product_id AS neighbor_id,
    row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT
        AS neighbor_rank,
    count(*) AS shared_sessions,
    count(*) / sqrt(a.reach * b.reach) AS cosine
FROM clicked AS a JOIN clicked AS b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.reach, b.reach
HAVING count(*) >= 2
QUALIFY neighbor_rank <= 5

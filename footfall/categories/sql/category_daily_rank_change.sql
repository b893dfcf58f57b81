WITH ranked AS (
    SELECT
        ts::DATE AS click_day,
        click_category_id AS category_id,
        row_number() OVER (PARTITION BY ts::DATE ORDER BY count(*) DESC, click_category_id)::INT
            AS category_rank,
        count(*) AS click_count
    FROM actions
    WHERE ts IS NOT NULL AND click_category_id IS NOT NULL
    GROUP BY ts::DATE, click_category_id
)
SELECT r.*, p.category_rank AS previous_rank, coalesce(p.click_count, 0) AS previous_count
FROM ranked AS r
LEFT JOIN ranked AS p ON p.category_id = r.category_id AND p.click_day = r.click_day - 1
WHERE r.category_rank <= 10

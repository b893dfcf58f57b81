WITH results AS (
    SELECT task_id, click_count FROM task_top_categories
    UNION ALL SELECT task_id, NULL FROM tasks WHERE task_type = 'page'
    UNION ALL SELECT task_id, click_count FROM task_top_products
)
SELECT
    a.task_id, a.task_type,
    CASE WHEN a.task_id IN (SELECT task_id FROM tasks) THEN 'done' ELSE 'rejected' END AS outcome,
    count(r.task_id) AS result_rows,
    sum(click_count)::BIGINT AS click_total
FROM analysis_task AS a LEFT JOIN results AS r ON a.task_id = r.task_id
GROUP BY a.task_id, a.task_type

WITH RECURSIVE runs AS (
    SELECT task_id, session_id, n, step_no
    FROM task_views JOIN flow_pages USING (task_id, page_id)
    WHERE step_no = 1
    UNION ALL
    SELECT r.task_id, r.session_id, v.n, f.step_no
    FROM runs AS r
    JOIN task_views AS v ON (v.task_id, v.session_id, v.n) = (r.task_id, r.session_id, r.n + 1)
    JOIN flow_pages AS f
        ON (f.task_id, f.step_no, f.page_id) = (r.task_id, r.step_no + 1, v.page_id)
)
SELECT task_id, step_no, page_id, count(n) AS run_count, count(DISTINCT session_id) AS session_count
FROM flow_pages LEFT JOIN runs USING (task_id, step_no)
GROUP BY ALL

-- From every view of the first page, take the earliest view that fills each further step.
WITH RECURSIVE
fillings AS (SELECT * FROM task_views JOIN flow_pages USING (task_id, page_id)),
successors AS MATERIALIZED (
    SELECT a.task_id, a.session_id, a.step_no, a.n, b.n AS next_n, b.ts AS next_ts
    FROM fillings AS a
    ASOF JOIN fillings AS b
        ON b.task_id = a.task_id AND b.session_id = a.session_id AND b.step_no = a.step_no + 1
        AND a.n < b.n
),
attempts AS (
    SELECT task_id, session_id, ts AS started, step_no, n FROM fillings WHERE step_no = 1
    UNION ALL
    SELECT task_id, session_id, started, step_no + 1, next_n
    FROM attempts JOIN successors USING (task_id, session_id, step_no, n)
    WHERE date_diff('second', started, next_ts) <= 1800
)
SELECT task_id, step_no, page_id, count(DISTINCT session_id) AS session_count
FROM flow_pages LEFT JOIN attempts USING (task_id, step_no)
GROUP BY ALL

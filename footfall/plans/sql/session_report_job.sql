WITH
kept AS (
    SELECT * FROM kept_sessions
    WHERE task_id = (SELECT min(task_id) FROM tasks WHERE task_type = 'session')
),
hours AS (
    SELECT start_time::DATE AS start_day, hour(start_time), count(*) AS n FROM kept GROUP BY ALL
),
quotas AS (
    SELECT least(
        n, (100 // count(DISTINCT start_day) OVER ()) * n // sum(n) OVER (PARTITION BY start_day)
    ) AS quota
    FROM hours
),
session_clicks AS (
    SELECT task_id, click_category_id AS category_id, session_id, count(*) AS session_clicks
    FROM task_actions
    GROUP BY ALL
)
SELECT
    task_id, category_id, session_id, click_count, order_count, pay_count, session_clicks,
    step_length AS detail_rows,
    (SELECT count(*) FROM kept) AS session_count,
    (SELECT sum(quota)::BIGINT FROM quotas) AS sampled_count
FROM session_clicks
JOIN kept USING (task_id, session_id)
JOIN task_top_categories USING (task_id, category_id)
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY session_clicks DESC, session_id) <= 10

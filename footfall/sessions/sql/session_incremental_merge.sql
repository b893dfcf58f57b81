SELECT
    session_id,
    min(ts) AS start_time,
    max(ts) AS end_time,
    date_diff('second', min(ts), max(ts)) AS visit_length,
    count(*) AS step_length,
    count(DISTINCT click_category_id) AS category_count,
    min(load_no) AS first_load,
    max(load_no) AS last_load
FROM (
    SELECT
        *,
        CASE
            WHEN action_date < '2024-03-02' THEN 1
            WHEN action_date < '2024-03-07' THEN 2
            ELSE 3
        END AS load_no
    FROM session_actions
)
GROUP BY session_id

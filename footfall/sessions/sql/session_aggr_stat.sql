SELECT
    task_id, session_count,
    coalesce((200 * COLUMNS('_ratio$') + session_count) // nullif(2 * session_count, 0), 0) / 100
FROM (
    SELECT
        task_id,
        count(session_id) AS session_count,
        count(*) FILTER (visit_length BETWEEN 1 AND 3) AS visit_length_1s_3s_ratio,
        count(*) FILTER (visit_length BETWEEN 4 AND 6) AS visit_length_4s_6s_ratio,
        count(*) FILTER (visit_length BETWEEN 7 AND 9) AS visit_length_7s_9s_ratio,
        count(*) FILTER (visit_length BETWEEN 10 AND 29) AS visit_length_10s_30s_ratio,
        count(*) FILTER (visit_length BETWEEN 30 AND 59) AS visit_length_30s_60s_ratio,
        count(*) FILTER (visit_length BETWEEN 60 AND 179) AS visit_length_1m_3m_ratio,
        count(*) FILTER (visit_length BETWEEN 180 AND 599) AS visit_length_3m_10m_ratio,
        count(*) FILTER (visit_length BETWEEN 600 AND 1799) AS visit_length_10m_30m_ratio,
        count(*) FILTER (visit_length >= 1800) AS visit_length_30m_ratio,
        count(*) FILTER (step_length BETWEEN 1 AND 3) AS step_length_1_3_ratio,
        count(*) FILTER (step_length BETWEEN 4 AND 6) AS step_length_4_6_ratio,
        count(*) FILTER (step_length BETWEEN 7 AND 9) AS step_length_7_9_ratio,
        count(*) FILTER (step_length BETWEEN 10 AND 29) AS step_length_10_30_ratio,
        count(*) FILTER (step_length BETWEEN 30 AND 59) AS step_length_30_60_ratio,
        count(*) FILTER (step_length >= 60) AS step_length_60_ratio
    FROM tasks LEFT JOIN kept_sessions USING (task_id)
    WHERE task_type = 'session'
    GROUP BY task_id
)

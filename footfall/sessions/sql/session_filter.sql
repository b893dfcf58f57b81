SELECT
    task_id, session_id, user_id, age, professional, city, sex,
    start_time, visit_length, step_length
FROM kept_sessions

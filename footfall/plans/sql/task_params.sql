SELECT
    a.task_id, a.task_type,
    t.task_id IS NOT NULL AS is_valid,
    t.* EXCLUDE (task_id, task_type, flow)
FROM analysis_task AS a LEFT JOIN tasks AS t ON a.task_id = t.task_id

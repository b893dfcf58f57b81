SELECT task_id, string_agg(page_slice || '=' || convert_rate, '|' ORDER BY step_no) AS convert_rate
FROM task_rates
WHERE task_id = (SELECT min(task_id) FROM tasks WHERE task_type = 'page')
GROUP BY task_id

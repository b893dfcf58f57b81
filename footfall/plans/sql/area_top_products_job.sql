SELECT * FROM task_top_products
WHERE task_id = (SELECT min(task_id) FROM tasks WHERE task_type = 'product')

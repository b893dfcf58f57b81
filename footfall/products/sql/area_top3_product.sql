SELECT * FROM task_top_products

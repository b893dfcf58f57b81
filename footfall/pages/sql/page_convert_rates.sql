SELECT * FROM task_rates

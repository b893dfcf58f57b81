SELECT task_id, category_id, category_rank, click_count, order_count, pay_count
FROM task_top_categories

SELECT DISTINCT click_time, province, city, user_id, ad_id FROM clicks WHERE NOT is_overdue

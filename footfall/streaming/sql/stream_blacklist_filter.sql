SELECT message_id, click_time, province, city, user_id, ad_id FROM allowed_clicks

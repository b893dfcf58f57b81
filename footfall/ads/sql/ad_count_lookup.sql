SELECT
    message_id, click_date, user_id, ad_id, carried_count, running_count,
    running_count >= 100 AS at_limit
FROM running_clicks

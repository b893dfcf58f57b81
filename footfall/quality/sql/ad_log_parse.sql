SELECT
    message_id,
    click_time IS NOT NULL AS well_formed,
    click_time, province, city, user_id, ad_id, click_date, date_key,
    strftime(click_time, '%Y%m%d%H%M') AS minute_key
FROM ad_click_log LEFT JOIN clicks USING (message_id)

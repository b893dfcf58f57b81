SELECT
    click_date, user_id, ad_id, click_count, user_id IN (SELECT user_id FROM listings) AS is_listed
FROM user_totals

SELECT
    click_date, user_id, ad_id,
    coalesce(carried_count, 0) AS old_count,
    coalesce(logged_count, 0) AS added_count,
    click_count,
    CASE
        WHEN logged_count IS NULL THEN 'unchanged'
        WHEN carried_count IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS change_kind
FROM user_totals

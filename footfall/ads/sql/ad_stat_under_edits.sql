WITH
marked AS (
    SELECT *, EXISTS (SELECT 1 FROM ad_blacklist AS b WHERE b.user_id = c.user_id) AS was_listed
    FROM clicks AS c
),
judged AS (
    SELECT date_key, ad_id, was_listed, coalesce(edit_kind = 'added', was_listed) AS is_listed
    FROM marked AS c
    LEFT JOIN (SELECT * FROM ad_blacklist_edit WHERE edit_kind IN ('added', 'removed')) AS e
        ON e.user_id = c.user_id AND epoch_us(edited_at) // 5000000 < arrival_micros // 5000000
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT
    date_key,
    ad_id,
    count(*) FILTER (NOT is_listed) AS click_count,
    count(*) FILTER (was_listed AND NOT is_listed) AS restored_clicks,
    count(*) FILTER (is_listed AND NOT was_listed) AS barred_clicks
FROM judged
GROUP BY date_key, ad_id

SELECT
    user_id, ad_id,
    max(size) AS peak_clicks,
    first(click_time ORDER BY size DESC, click_time) AS peak_time,
    count(*) AS click_count
FROM (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY user_id, ad_id ORDER BY epoch_ms(click_time)
            RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW
        ) AS size
    FROM clicks
)
GROUP BY user_id, ad_id
HAVING peak_clicks >= 10

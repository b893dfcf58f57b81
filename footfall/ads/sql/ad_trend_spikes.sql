SELECT
    *,
    coalesce(sum(click_count) OVER (
        PARTITION BY ad_id ORDER BY minute_start
        RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ), 0)::BIGINT AS previous_hour_clicks
FROM (
    SELECT ad_id, date_trunc('minute', click_time) AS minute_start, count(*) AS click_count
    FROM allowed_clicks
    GROUP BY ALL
)
QUALIFY click_count >= 5 AND 12 * click_count >= previous_hour_clicks

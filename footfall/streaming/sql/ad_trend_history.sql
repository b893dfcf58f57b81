WITH
kept AS (
    SELECT
        click_date, strftime(click_time, '%H') AS click_hour, strftime(click_time, '%M') AS click_minute,
        ad_id, arrival_micros // 10000000 AS slot, count(*) AS click_count
    FROM clicks LEFT JOIN (SELECT user_id, origin, listed_at FROM listings) USING (user_id)
    WHERE origin IS NULL OR arrival_micros < epoch_us(listed_at)
    GROUP BY ALL
),
-- A window is named by its last ten-second slot, and a click lies in 360 of them.
windows AS (
    SELECT click_date, click_hour, click_minute, ad_id, last_slot, sum(click_count)::BIGINT AS clicks
    FROM (SELECT *, unnest(range(slot, slot + 360)) AS last_slot FROM kept)
    WHERE last_slot <= (SELECT max(epoch_us(arrival_time)) // 10000000 FROM ad_click_log)
    GROUP BY ALL
)
SELECT
    click_date, click_hour, click_minute, ad_id,
    arg_max(clicks, last_slot) AS click_count, max(clicks) AS peak_count
FROM windows
GROUP BY ALL

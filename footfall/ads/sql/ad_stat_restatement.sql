SELECT
    date_key, province, city, clicks.ad_id,
    count(*) AS raw_clicks,
    count(origin) AS removed_clicks,
    count(*) - count(origin) AS click_count
FROM clicks LEFT JOIN listings USING (user_id)
GROUP BY ALL

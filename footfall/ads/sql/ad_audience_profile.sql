SELECT
    ad_id, sex, age_band,
    count(*) AS click_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (n >= 2) AS repeat_users
FROM (SELECT *, count(*) OVER (PARTITION BY ad_id, user_id) AS n FROM allowed_clicks)
JOIN users USING (user_id)
GROUP BY ALL

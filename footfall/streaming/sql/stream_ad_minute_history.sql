SELECT
    ad_id,
    date_trunc('minute', click_time) AS minute_start,
    count(*) FILTER (NOT is_overdue) AS click_count,
    count(*) FILTER (is_overdue) AS overdue_count
FROM allowed_clicks
GROUP BY ALL

SELECT
    date_key, province, city, ad_id,
    count(*) AS click_count,
    last_load,
    nullif(count(*) FILTER (load_no < last_load), 0) AS previous_count
FROM (
    SELECT *, max(load_no) OVER (PARTITION BY date_key, province, city, ad_id) AS last_load
    FROM allowed_clicks
)
GROUP BY date_key, province, city, ad_id, last_load

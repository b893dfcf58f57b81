SELECT *
FROM top_ads
JOIN (SELECT date_key, province, max(load_no) AS last_load FROM allowed_clicks GROUP BY ALL)
    USING (date_key, province)

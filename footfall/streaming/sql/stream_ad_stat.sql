SELECT date_key, province, city, ad_id, count(*) AS click_count FROM allowed_clicks GROUP BY ALL

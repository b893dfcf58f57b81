SELECT
    CASE grouping(area, city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'area' ELSE 'total' END AS grain,
    area, city_id,
    count(*) AS click_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT product_id) AS product_count,
    count(*) FILTER (product_status = 'Self') AS self_clicks
FROM city_clicks JOIN products USING (product_id)
GROUP BY ROLLUP (area, city_id)
HAVING count(*) > 0

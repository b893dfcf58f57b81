SELECT
    ts::DATE AS click_day, area, product_id,
    row_number() OVER (PARTITION BY ts::DATE, area ORDER BY count(*) DESC, product_id)::INT
        AS product_rank,
    count(*) AS click_count, product_name
FROM city_clicks JOIN products USING (product_id)
WHERE ts IS NOT NULL
GROUP BY ts::DATE, area, product_id, product_name
QUALIFY product_rank <= 3

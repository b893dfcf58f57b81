SELECT
    area, product_id,
    count(*) AS click_count,
    array_to_string([c.label FOR c IN list_sort(list(DISTINCT city_entry))], ',') AS city_infos
FROM city_clicks
GROUP BY area, product_id

SELECT
    area, raw_status,
    count(*) AS click_count,
    array_to_string([c.label FOR c IN list_sort(list(DISTINCT city_entry))], ',') AS city_infos
FROM city_clicks JOIN products USING (product_id)
GROUP BY area, raw_status

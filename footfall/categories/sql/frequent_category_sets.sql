WITH RECURSIVE
baskets AS (SELECT list_distinct(order_categories) AS ids FROM actions WHERE len(ids) > 0),
subsets AS (
    SELECT ids, []::BIGINT[] AS chosen, 0::BIGINT AS n FROM baskets
    UNION ALL
    SELECT ids, list_append(chosen, id), count(*) OVER (PARTITION BY chosen, id) AS found
    FROM (SELECT ids, chosen, unnest(ids) AS id FROM subsets)
    WHERE id > coalesce(chosen[-1], -1)
    QUALIFY found >= 5 AND found * 500 >= (SELECT count(*) FROM baskets)
)
SELECT DISTINCT
    array_to_string(chosen, ',') AS category_ids,
    len(chosen)::INT AS set_size,
    n AS basket_count,
    n / (SELECT count(*) FROM baskets) AS support
FROM subsets
WHERE len(chosen) > 0

WITH
searches AS (SELECT session_id, ts, search_keyword FROM session_actions WHERE search_keyword <> ''),
credited AS (
    SELECT s.keyword AS search_keyword, count(*) AS n, count(DISTINCT click_product_id) AS products
    FROM (SELECT * FROM session_actions WHERE click_product_id IS NOT NULL) AS c
    ASOF JOIN (
        SELECT session_id, ts, max(search_keyword) AS keyword FROM searches GROUP BY ALL
    ) AS s
        ON c.session_id = s.session_id AND c.ts >= s.ts
    GROUP BY s.keyword
)
SELECT
    search_keyword,
    count(*) AS search_count,
    coalesce(max(n), 0) AS click_count,
    coalesce(max(credited.products), 0) AS product_count
FROM searches LEFT JOIN credited USING (search_keyword)
GROUP BY search_keyword

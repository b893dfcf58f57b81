SELECT
    a.page_id AS from_page,
    b.page_id AS to_page,
    a.page_id || '_' || b.page_id AS page_slice,
    count(*) AS move_count,
    count(DISTINCT a.session_id) AS session_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.page_id) AS move_share
FROM views AS a JOIN views AS b ON b.session_id = a.session_id AND b.n = a.n + 1
GROUP BY a.page_id, b.page_id

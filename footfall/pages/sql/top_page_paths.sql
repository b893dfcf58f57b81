WITH
changes AS (
    SELECT * FROM views
    QUALIFY page_id IS DISTINCT FROM lag(page_id) OVER (PARTITION BY session_id ORDER BY n)
),
paths AS (
    SELECT
        session_id,
        page_id || ',' || lead(page_id, 1) OVER w || ',' || lead(page_id, 2) OVER w || ','
            || lead(page_id, 3) OVER w AS page_path
    FROM changes
    WINDOW w AS (PARTITION BY session_id ORDER BY n)
)
SELECT
    page_path,
    row_number() OVER (ORDER BY count(*) DESC, page_path)::INT AS path_rank,
    count(*) AS path_count,
    count(DISTINCT session_id) AS session_count
FROM paths
WHERE page_path IS NOT NULL
GROUP BY page_path
QUALIFY path_rank <= 100

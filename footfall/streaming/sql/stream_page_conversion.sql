WITH
moves AS (
    SELECT page_id, lag(page_id) OVER (PARTITION BY session_id ORDER BY n) AS from_page FROM views
),
steps AS (
    SELECT step_no, count(page_id) AS slice_count
    FROM (SELECT unnest([1, 2, 3, 4]) AS step_no)
    LEFT JOIN moves ON from_page = step_no AND page_id = step_no + 1
    GROUP BY step_no
)
SELECT *, coalesce((200 * slice_count + base_count) // nullif(2 * base_count, 0), 0) / 100
    AS convert_rate
FROM (
    SELECT
        step_no,
        step_no || '_' || (step_no + 1) AS page_slice,
        slice_count,
        coalesce(
            lag(slice_count) OVER (ORDER BY step_no), (SELECT count(*) FROM views WHERE page_id = 1)
        ) AS base_count
    FROM steps
)

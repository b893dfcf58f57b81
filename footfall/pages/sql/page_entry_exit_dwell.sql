SELECT
    page_id,
    count(*) AS view_count,
    count(*) FILTER (n = 1) AS entry_count,
    count(*) FILTER (dwell IS NULL) AS exit_count,
    count(*) FILTER (n = 1 AND dwell IS NULL) AS bounce_count,
    avg(dwell) FILTER (dwell <= 1800) AS mean_dwell
FROM (
    SELECT *, date_diff('second', ts, lead(ts) OVER (PARTITION BY session_id ORDER BY n)) AS dwell
    FROM views
)
GROUP BY page_id

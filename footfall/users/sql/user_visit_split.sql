WITH
gaps AS (
    SELECT user_id, session_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
    FROM actions
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap IS NULL OR gap > INTERVAL 1800 SECONDS)
            OVER (PARTITION BY user_id ORDER BY ts) AS visit_no
    FROM gaps
)
SELECT
    user_id, visit_no,
    min(ts) AS start_time,
    max(ts) AS end_time,
    count(*) AS step_length,
    count(DISTINCT session_id) AS session_count
FROM numbered
GROUP BY user_id, visit_no

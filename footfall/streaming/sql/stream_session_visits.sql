WITH
gaps AS (
    SELECT session_id, ts, ts - lag(ts) OVER (PARTITION BY session_id ORDER BY ts) AS gap
    FROM session_actions
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > INTERVAL 1800 SECONDS) OVER (PARTITION BY session_id ORDER BY ts)
            AS pauses
    FROM gaps
)
SELECT
    session_id,
    min(ts) AS start_time,
    max(ts) AS end_time,
    date_diff('second', min(ts), max(ts)) AS visit_length,
    count(*) AS step_length
FROM numbered
GROUP BY session_id, pauses

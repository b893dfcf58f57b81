SELECT
    coalesce(visit, 'all') AS visit_bucket,
    coalesce(steps, 'all') AS step_bucket,
    count(*) AS session_count
FROM (
    SELECT
        CASE
            WHEN visit_length = 0 THEN 'none'
            WHEN visit_length <= 3 THEN '1s_3s'
            WHEN visit_length <= 6 THEN '4s_6s'
            WHEN visit_length <= 9 THEN '7s_9s'
            WHEN visit_length < 30 THEN '10s_30s'
            WHEN visit_length < 60 THEN '30s_60s'
            WHEN visit_length < 180 THEN '1m_3m'
            WHEN visit_length < 600 THEN '3m_10m'
            WHEN visit_length < 1800 THEN '10m_30m'
            ELSE '30m'
        END AS visit,
        CASE
            WHEN step_length <= 3 THEN '1_3'
            WHEN step_length <= 6 THEN '4_6'
            WHEN step_length <= 9 THEN '7_9'
            WHEN step_length < 30 THEN '10_30'
            WHEN step_length < 60 THEN '30_60'
            ELSE '60'
        END AS steps
    FROM sessions
)
GROUP BY CUBE (visit, steps)
HAVING count(*) > 0

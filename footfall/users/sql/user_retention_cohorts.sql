WITH
days AS (
    SELECT DISTINCT user_id, ts::DATE AS active_day
    FROM actions
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_day) AS cohort_size
    FROM (SELECT user_id, min(active_day) AS cohort_day FROM days GROUP BY user_id)
)
SELECT
    cohort_day,
    (active_day - cohort_day)::INT AS day_offset,
    count(*) AS active_users,
    cohort_size,
    count(*) / cohort_size AS retention
FROM days JOIN cohorts USING (user_id)
GROUP BY cohort_day, active_day, cohort_size

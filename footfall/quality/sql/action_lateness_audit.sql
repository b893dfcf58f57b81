SELECT
    action_date, log_day,
    count(*) AS row_count,
    count(*) FILTER (ts::DATE < log_day) AS late_rows,
    count(*) FILTER (ts::DATE = log_day) AS same_day_rows,
    count(*) FILTER (ts::DATE > log_day) AS early_rows,
    count(*) FILTER (ts IS NULL OR log_day IS NULL) AS unreadable_rows,
    max(date_diff('second', ts, log_day::TIMESTAMP)) FILTER (ts::DATE < log_day) AS max_late_seconds
FROM (
    SELECT
        *,
        CASE
            WHEN action_date LIKE '0000%' THEN NULL
            WHEN regexp_full_match(action_date, '\d{4}-\d\d-\d\d')
            THEN try_strptime(action_date, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(action_date, '\d{8}')
            THEN try_strptime(action_date, '%Y%m%d')::DATE
        END AS log_day
    FROM actions
)
GROUP BY action_date, log_day

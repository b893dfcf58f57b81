SELECT
    action_date, verdict,
    count(*) AS row_count,
    min(ts) FILTER (is_accepted) AS first_time,
    max(ts) FILTER (is_accepted) AS last_time,
    (sum(coalesce(len(COLUMNS('^(order|pay)_(categories|products)$')), 0))
        FILTER (is_accepted))::BIGINT
FROM (
    SELECT
        *,
        CASE
            WHEN session_id IS NULL THEN 'no_session'
            WHEN ts IS NULL THEN 'bad_time'
            ELSE 'accepted'
        END AS verdict,
        verdict = 'accepted' AS is_accepted
    FROM actions
)
GROUP BY action_date, verdict

WITH
open_accounts AS (SELECT user_id FROM user_info),
affected AS (
    SELECT session_id FROM user_visit_action
    WHERE user_id IS NOT NULL AND user_id NOT IN (FROM open_accounts) AND session_id IS NOT NULL
),
logged AS (
    SELECT
        'user_visit_action' AS table_name, action_date AS log_day, user_id,
        user_id IS NULL AND session_id IN (FROM affected) AS goes_along
    FROM user_visit_action
    UNION ALL
    SELECT 'ad_click_log', strftime(make_timestamp(epoch_us(arrival_time)), '%Y-%m-%d'), user_id, false
    FROM ad_click_log LEFT JOIN clicks USING (message_id)
    UNION ALL
    SELECT 'ad_click_carryover', click_date, user_id, false FROM ad_click_carryover
),
judged AS (SELECT *, user_id IS NOT NULL AND user_id NOT IN (FROM open_accounts) AS is_closed FROM logged)
SELECT
    table_name,
    log_day,
    count(*) AS rows_in,
    count(*) FILTER (is_closed OR goes_along) AS rows_removed,
    rows_in - rows_removed AS rows_out,
    count(DISTINCT user_id) FILTER (is_closed) AS closed_accounts
FROM judged
GROUP BY table_name, log_day

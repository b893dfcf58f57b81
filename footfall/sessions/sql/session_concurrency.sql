WITH
moments AS (SELECT DISTINCT session_id, epoch(ts)::BIGINT AS second FROM session_actions),
online AS (
    SELECT session_id, unnest(range(second, least(second + 1800, next_second))) AS second
    FROM (
        SELECT *, lead(second) OVER (PARTITION BY session_id ORDER BY second) AS next_second
        FROM moments
    )
),
timed AS (
    SELECT session_id, make_timestamp(second * 1000000) AS moment, date_trunc('hour', moment) AS hour
    FROM online
),
seconds AS (SELECT hour, moment, count(*) AS sessions FROM timed GROUP BY ALL),
hours AS (SELECT hour, count(DISTINCT session_id) AS session_count FROM timed GROUP BY ALL)
SELECT
    hour AS hour_start,
    session_count,
    max(sessions) AS peak_sessions,
    first(moment ORDER BY sessions DESC, moment) AS peak_time,
    sum(sessions)::BIGINT AS online_seconds
FROM seconds JOIN hours USING (hour)
GROUP BY hour, session_count

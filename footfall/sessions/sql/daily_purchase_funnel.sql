WITH
searched AS (
    SELECT session_id, min(ts) AS since FROM session_actions WHERE search_keyword <> '' GROUP BY ALL
),
clicked AS (
    SELECT session_id, min(ts) AS since FROM session_actions JOIN searched AS s USING (session_id)
    WHERE click_product_id IS NOT NULL AND ts >= s.since GROUP BY ALL
),
ordered AS (
    SELECT session_id, min(ts) AS since FROM session_actions JOIN clicked AS c USING (session_id)
    WHERE order_product_ids IS NOT NULL AND ts >= c.since GROUP BY ALL
),
paid AS (
    SELECT session_id, min(ts) AS since FROM session_actions JOIN ordered AS o USING (session_id)
    WHERE pay_product_ids IS NOT NULL AND ts >= o.since GROUP BY ALL
)
SELECT
    start_time::DATE AS start_day,
    count(*) AS session_count,
    count(searched.since) AS searched,
    count(clicked.since) AS clicked,
    count(ordered.since) AS ordered,
    count(paid.since) AS paid
FROM sessions
LEFT JOIN searched USING (session_id)
LEFT JOIN clicked USING (session_id)
LEFT JOIN ordered USING (session_id)
LEFT JOIN paid USING (session_id)
GROUP BY start_day

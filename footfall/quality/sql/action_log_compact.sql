SELECT
    ts::DATE AS event_day,
    sum(copies)::BIGINT AS rows_in,
    count(*) AS rows_out,
    count(ts) FILTER (action_date IS DISTINCT FROM strftime(ts, '%Y-%m-%d')) AS rows_moved
FROM (SELECT *, count(*) AS copies FROM actions GROUP BY ALL)
GROUP BY event_day

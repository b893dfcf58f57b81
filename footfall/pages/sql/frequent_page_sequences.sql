-- Extend each frequent flow, in each session, by the earliest later view of every page.
WITH RECURSIVE flows AS (
    SELECT DISTINCT session_id, []::BIGINT[] AS pages, 0::BIGINT AS reached FROM views
    UNION ALL
    SELECT f.session_id, list_append(f.pages, v.page_id), min(v.n)
    FROM flows AS f JOIN views AS v ON v.session_id = f.session_id AND v.n > f.reached
    WHERE len(f.pages) < 4
    GROUP BY f.session_id, f.pages, v.page_id
    QUALIFY 10 * count(*) OVER (PARTITION BY f.pages, v.page_id)
        >= (SELECT count(DISTINCT session_id) FROM views)
)
SELECT
    array_to_string(flows.pages, ',') AS page_flow,
    len(flows.pages)::INT AS flow_length,
    count(*) AS session_count
FROM flows
WHERE len(flows.pages) >= 2
GROUP BY flows.pages

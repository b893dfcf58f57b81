WITH
cases AS (
    SELECT
        lag(page_id) OVER w AS previous_page,
        page_id,
        lead(page_id) OVER w AS outcome,
        first(ts) OVER w < TIMESTAMP '2024-03-08' AS is_training
    FROM views
    WINDOW w AS (PARTITION BY session_id ORDER BY n)
    QUALIFY previous_page IS NOT NULL AND outcome IS NOT NULL
),
by_pair AS (
    SELECT previous_page, page_id, outcome AS guess FROM cases WHERE is_training
    GROUP BY previous_page, page_id, outcome
    QUALIFY row_number() OVER (
        PARTITION BY previous_page, page_id ORDER BY count(*) DESC, outcome
    ) = 1
),
by_page AS (
    SELECT page_id, outcome AS guess FROM cases WHERE is_training
    GROUP BY page_id, outcome
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY count(*) DESC, outcome) = 1
)
SELECT
    previous_page, page_id,
    coalesce(by_pair.guess, by_page.guess) AS predicted_page,
    count(*) FILTER (is_training) AS train_cases,
    count(*) FILTER (NOT is_training) AS test_cases,
    count(*) FILTER (NOT is_training AND outcome = coalesce(by_pair.guess, by_page.guess))
        AS test_hits
FROM cases LEFT JOIN by_pair USING (previous_page, page_id) LEFT JOIN by_page USING (page_id)
GROUP BY ALL

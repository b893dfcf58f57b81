WITH peaks AS (
    SELECT user_id, max(n) AS peak, sum(n) AS total
    FROM (SELECT user_id, count(*) AS n FROM clicks GROUP BY user_id, ad_id, click_date)
    GROUP BY user_id
)
SELECT
    threshold,
    count(user_id) AS caught_users,
    count(*) FILTER (user_id IN (SELECT user_id FROM ad_blacklist)) AS already_listed,
    coalesce(sum(total), 0)::BIGINT AS caught_clicks
FROM (SELECT unnest([3, 10, 20, 50, 100, 200]) AS threshold) LEFT JOIN peaks ON peak >= threshold
GROUP BY threshold

WITH RECURSIVE
logins AS (SELECT DISTINCT session_id, user_id FROM user_visit_action WHERE user_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM logins AS a JOIN logins AS b USING (session_id)
),
reach AS (
    SELECT user_id, user_id AS reached FROM logins
    UNION
    SELECT user_id, other FROM reach JOIN links ON reached = one
)
SELECT
    user_id, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    count(*) FILTER (user_id IN (SELECT user_id FROM ad_blacklist)) OVER (PARTITION BY group_id)
        AS listed_users
FROM (SELECT user_id, min(reached) AS group_id FROM reach GROUP BY user_id)

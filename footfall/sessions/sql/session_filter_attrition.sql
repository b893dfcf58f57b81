SELECT
    task_id,
    count(session_id) AS session_count,
    count(*) FILTER (j.known_user) AS known_user,
    count(*) FILTER (j.known_user AND j.pass_age) AS pass_age,
    count(*) FILTER (j.known_user AND j.pass_professional) AS pass_professional,
    count(*) FILTER (j.known_user AND j.pass_city) AS pass_city,
    count(*) FILTER (j.known_user AND j.pass_sex) AS pass_sex,
    count(*) FILTER (j.known_user AND j.pass_keywords) AS pass_keywords,
    count(*) FILTER (j.known_user AND j.pass_categories) AS pass_categories,
    count(*) FILTER (j.pass_all) AS pass_all,
    count(*) FILTER (j.known_user AND j.pass_sex_equal) AS pass_sex_equal
FROM tasks LEFT JOIN screened_sessions AS j USING (task_id)
WHERE task_type = 'session'
GROUP BY task_id

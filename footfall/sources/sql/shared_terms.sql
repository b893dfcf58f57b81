-- Terms that the reports' SQL definitions share (DuckDB).
WITH
-- Actions with their time (null unless valid) and their id lists as numbers.
actions AS NOT MATERIALIZED (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND action_time NOT LIKE '0000%'
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S')
        END AS ts,
        [trim(x)::BIGINT FOR x IN split(order_category_ids, ',')
            IF regexp_full_match(x, ' *\d{1,18} *')] AS order_categories,
        [trim(x)::BIGINT FOR x IN split(order_product_ids, ',')
            IF regexp_full_match(x, ' *\d{1,18} *')] AS order_products,
        [trim(x)::BIGINT FOR x IN split(pay_category_ids, ',')
            IF regexp_full_match(x, ' *\d{1,18} *')] AS pay_categories,
        [trim(x)::BIGINT FOR x IN split(pay_product_ids, ',')
            IF regexp_full_match(x, ' *\d{1,18} *')] AS pay_products
    FROM user_visit_action
),
session_actions AS NOT MATERIALIZED (
    SELECT * FROM actions WHERE session_id IS NOT NULL AND ts IS NOT NULL
),
sessions AS (
    SELECT
        session_id,
        first(user_id ORDER BY ts DESC, user_id DESC) FILTER (user_id IS NOT NULL) AS user_id,
        min(ts) AS start_time,
        max(ts) AS end_time,
        date_diff('second', min(ts), max(ts)) AS visit_length,
        count(*) AS step_length,
        coalesce(
            string_agg(DISTINCT search_keyword, ',' ORDER BY search_keyword)
                FILTER (search_keyword <> ''),
            ''
        ) AS search_keywords,
        coalesce(array_to_string(list_sort(list_distinct(list(click_category_id))), ','), '')
            AS click_category_ids
    FROM session_actions
    GROUP BY session_id
),
hour_quotas AS (
    SELECT *, least(day_quota * session_count // day_sessions, session_count) AS hour_quota
    FROM (
        SELECT
            date_hour,
            session_count,
            (sum(session_count) OVER (PARTITION BY left(date_hour, 10)))::BIGINT AS day_sessions,
            100 // count(DISTINCT left(date_hour, 10)) OVER () AS day_quota
        FROM (
            SELECT strftime(start_time, '%Y-%m-%d_%H') AS date_hour, count(*) AS session_count
            FROM sessions
            GROUP BY ALL
        )
    )
),
-- Page views, numbered within their session.
views AS (
    SELECT
        session_id, page_id, ts,
        row_number() OVER (PARTITION BY session_id ORDER BY ts, page_id) AS n
    FROM session_actions
    WHERE page_id IS NOT NULL
),
-- One row for each time that an action names a category.
category_mentions AS NOT MATERIALIZED (
    SELECT *, click_category_id AS category_id, 'click' AS stage
    FROM actions WHERE click_category_id IS NOT NULL
    UNION ALL SELECT *, unnest(order_categories), 'order' FROM actions
    UNION ALL SELECT *, unnest(pay_categories), 'pay' FROM actions
),
top_sessions AS (
    SELECT
        category_id, session_id, category_rank,
        row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id)::INT
            AS session_rank,
        count(*) AS click_count
    FROM session_actions
    JOIN (
        SELECT
            category_id,
            row_number() OVER (
                ORDER BY count(*) FILTER (stage = 'click') DESC,
                    count(*) FILTER (stage = 'order') DESC,
                    count(*) FILTER (stage = 'pay') DESC,
                    category_id
            )::INT AS category_rank
        FROM category_mentions
        WHERE session_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY category_id
        QUALIFY category_rank <= 10
    ) ON click_category_id = category_id
    GROUP BY category_id, session_id, category_rank
    QUALIFY session_rank <= 10
),
users AS (
    SELECT DISTINCT user_id, age, professional, city, sex, floor(age / 10)::BIGINT * 10 AS age_band
    FROM user_info
),
products AS (
    SELECT DISTINCT
        product_id,
        product_name,
        CASE WHEN json_valid(extend_info) THEN extend_info ->> '$.product_status' END AS raw_status,
        CASE WHEN raw_status = '0' THEN 'Self' ELSE 'Third Party' END AS product_status
    FROM product_info
),
-- Product clicks from known cities.
city_clicks AS NOT MATERIALIZED (
    SELECT
        *,
        click_product_id AS product_id,
        {'id': city_id, 'label': city_id || ':' || coalesce(city_name, 'null')} AS city_entry
    FROM actions JOIN city_info USING (city_id)
    WHERE click_product_id IS NOT NULL
),
task_texts AS (
    SELECT
        task_id, task_type, doc,
        nullif(doc ->> '$.startDate[0]', '') AS start_date,
        nullif(doc ->> '$.endDate[0]', '') AS end_date,
        nullif(doc ->> '$.startAge[0]', '') AS start_age,
        nullif(doc ->> '$.endAge[0]', '') AS end_age,
        nullif(doc ->> '$.professionals[0]', '') AS professionals,
        nullif(doc ->> '$.cities[0]', '') AS cities,
        nullif(doc ->> '$.sex[0]', '') AS sex,
        nullif(doc ->> '$.keywords[0]', '') AS keywords,
        nullif(doc ->> '$.categoryIds[0]', '') AS category_ids,
        nullif(doc ->> '$.targetPageFlow[0]', '') AS target_page_flow,
        [trim(x)::BIGINT FOR x IN split(target_page_flow, ',')
            IF regexp_full_match(x, ' *\d{1,18} *')] AS flow
    FROM (SELECT *, CASE WHEN json_valid(task_param) THEN task_param END AS doc FROM analysis_task)
),
tasks AS (
    SELECT * EXCLUDE (doc)
        REPLACE (try_cast(start_age AS INT) AS start_age, try_cast(end_age AS INT) AS end_age)
    FROM task_texts
    WHERE task_type IN ('session', 'page', 'product')
        AND json_type(doc) = 'OBJECT'
        AND len([kind FOR kind IN json_type(doc, '$.*') IF kind <> 'ARRAY']) = 0
        AND regexp_full_match(coalesce(start_age, '0'), '\d{1,9}')
        AND regexp_full_match(coalesce(end_age, '0'), '\d{1,9}')
        AND (task_type <> 'page' OR len(flow) >= 2)
),
-- Each valid task with each logged date in its range.
task_dates AS (
    SELECT task_id, task_type, action_date AS task_date
    FROM tasks, (SELECT DISTINCT action_date FROM user_visit_action)
    WHERE (start_date IS NULL OR action_date >= start_date)
        AND (end_date IS NULL OR action_date <= end_date)
),
task_actions AS NOT MATERIALIZED (
    SELECT * FROM session_actions JOIN task_dates ON action_date IS NOT DISTINCT FROM task_date
),
-- Every session of every session task, with the verdict of each filter.
screened_sessions AS (
    SELECT
        s.task_id, session_id, s.user_id, age, professional, city, u.sex,
        start_time, visit_length, step_length,
        u.user_id IS NOT NULL AS known_user,
        start_age IS NULL OR end_age IS NULL OR age BETWEEN start_age AND end_age AS pass_age,
        professionals IS NULL OR list_contains(split(professionals, ','), nullif(professional, ''))
            AS pass_professional,
        cities IS NULL OR list_contains(split(cities, ','), nullif(city, '')) AS pass_city,
        t.sex IS NULL OR list_contains(split(t.sex, ','), nullif(u.sex, '')) AS pass_sex,
        t.sex IS NULL OR t.sex = u.sex AS pass_sex_equal,
        keywords IS NULL OR list_has_any(split(keywords, ','), searched) AS pass_keywords,
        category_ids IS NULL OR list_has_any(
            [trim(x)::BIGINT FOR x IN split(category_ids, ',')
                IF regexp_full_match(x, ' *\d{1,18} *')], clicked
        ) AS pass_categories,
        known_user AND pass_age AND pass_professional AND pass_city AND pass_sex
            AND pass_keywords AND pass_categories AS pass_all
    FROM (
        SELECT
            task_id, session_id,
            first(user_id ORDER BY ts DESC, user_id DESC) FILTER (user_id IS NOT NULL) AS user_id,
            min(ts) AS start_time,
            date_diff('second', min(ts), max(ts)) AS visit_length,
            count(*) AS step_length,
            list(DISTINCT search_keyword) FILTER (search_keyword <> '') AS searched,
            list(DISTINCT click_category_id) AS clicked
        FROM task_actions
        WHERE task_type = 'session'
        GROUP BY task_id, session_id
    ) AS s
    JOIN tasks AS t USING (task_id)
    LEFT JOIN users AS u ON s.user_id = u.user_id
),
kept_sessions AS (SELECT * FROM screened_sessions WHERE pass_all),
task_top_categories AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY task_id
            ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
        )::INT AS category_rank
    FROM (
        SELECT
            task_id, category_id,
            count(*) FILTER (stage = 'click') AS click_count,
            count(*) FILTER (stage = 'order') AS order_count,
            count(*) FILTER (stage = 'pay') AS pay_count
        FROM category_mentions
        JOIN task_dates ON action_date IS NOT DISTINCT FROM task_date
        SEMI JOIN kept_sessions USING (task_id, session_id)
        WHERE ts IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY category_rank <= 10
),
task_top_products AS (
    SELECT
        task_id, area,
        CASE
            WHEN area IN ('华北', '华东') THEN 'A级'
            WHEN area IN ('华南', '华中') THEN 'B级'
            WHEN area IN ('西北', '西南') THEN 'C级'
            ELSE 'D级'
        END AS area_level,
        product_id,
        array_to_string([c.label FOR c IN list_sort(list(DISTINCT city_entry))], ',') AS city_infos,
        count(*) AS click_count, product_name, product_status
    FROM city_clicks
    JOIN products USING (product_id)
    JOIN task_dates ON action_date IS NOT DISTINCT FROM task_date AND task_type = 'product'
    GROUP BY task_id, area, product_id, product_name, product_status
    QUALIFY row_number() OVER (PARTITION BY task_id, area ORDER BY count(*) DESC, product_id) <= 3
),
task_views AS (
    SELECT
        task_id, session_id, page_id, ts,
        row_number() OVER in_order AS n,
        lag(page_id) OVER in_order AS from_page
    FROM task_actions
    WHERE task_type = 'page' AND page_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY task_id, session_id ORDER BY ts, page_id)
),
flow_pages AS (
    SELECT task_id, generate_subscripts(flow, 1)::INT AS step_no, unnest(flow) AS page_id
    FROM tasks
    WHERE task_type = 'page'
),
task_rates AS (
    SELECT
        task_id, step_no, page_slice, slice_count,
        lag(slice_count, 1, from_views) OVER (PARTITION BY task_id ORDER BY step_no) AS base_count,
        coalesce((200 * slice_count + base_count) // nullif(2 * base_count, 0), 0) / 100
            AS convert_rate
    FROM (
        SELECT
            a.task_id, a.step_no, a.page_id || '_' || b.page_id AS page_slice,
            count(*) FILTER (v.from_page = a.page_id AND v.page_id = b.page_id) AS slice_count,
            count(*) FILTER (v.page_id = a.page_id) AS from_views
        FROM flow_pages AS a
        JOIN flow_pages AS b ON b.task_id = a.task_id AND b.step_no = a.step_no + 1
        LEFT JOIN task_views AS v ON v.task_id = a.task_id
        GROUP BY ALL
    )
),
-- The well-formed ad clicks.
clicks AS (
    SELECT
        message_id,
        epoch_us(arrival_time) AS arrival_micros,
        epoch_ms(try_cast(f[1] AS BIGINT)) AS click_time,
        f[2] AS province,
        f[3] AS city,
        try_cast(f[4] AS BIGINT) AS user_id,
        try_cast(f[5] AS BIGINT) AS ad_id,
        strftime(click_time, '%Y-%m-%d') AS click_date,
        strftime(click_time, '%Y%m%d') AS date_key,
        arrival_micros - epoch_us(click_time) > 3600000000 AS is_overdue,
        1 + (arrival_micros >= epoch_us(TIMESTAMP '2024-03-02 12:00:00'))::INT
            + (arrival_micros >= epoch_us(TIMESTAMP '2024-03-07 12:00:00'))::INT AS load_no
    FROM (SELECT *, split(log_line, ' ') AS f FROM ad_click_log)
    WHERE regexp_full_match(f[1], '\d{1,13}') AND f[2] <> '' AND f[3] <> ''
        AND regexp_full_match(f[4], '\d{1,18}') AND regexp_full_match(f[5], '\d{1,18}')
),
allowed_clicks AS (SELECT * FROM clicks ANTI JOIN ad_blacklist USING (user_id)),
carried AS (
    SELECT click_date, user_id, ad_id, sum(click_count)::BIGINT AS carried_count
    FROM ad_click_carryover
    GROUP BY ALL
),
running_clicks AS (
    SELECT
        clicks.*,
        coalesce(carried.carried_count, 0) AS carried_count,
        coalesce(carried.carried_count, 0) + row_number() OVER (
            PARTITION BY click_date, user_id, ad_id ORDER BY arrival_micros, message_id
        ) AS running_count
    FROM clicks LEFT JOIN carried USING (click_date, user_id, ad_id)
),
-- The blacklist once the whole log has arrived.
listings AS (
    SELECT DISTINCT user_id, 'initial' AS origin FROM ad_blacklist
    UNION ALL BY NAME
    SELECT
        user_id, 'stream' AS origin,
        make_timestamp(arrival_micros // 5000000 * 5000000) AS listed_at, click_date, ad_id
    FROM running_clicks ANTI JOIN ad_blacklist USING (user_id)
    WHERE running_count >= 100
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrival_micros, message_id) = 1
),
user_totals AS (
    SELECT click_date, user_id, ad_id, carried_count, logged_count,
        coalesce(carried_count, 0) + coalesce(logged_count, 0) AS click_count
    FROM (SELECT click_date, user_id, ad_id, count(*) AS logged_count FROM clicks GROUP BY ALL)
    FULL JOIN carried USING (click_date, user_id, ad_id)
),
top_ads AS (
    SELECT
        date_key, province, ad_id,
        row_number() OVER (PARTITION BY date_key, province ORDER BY count(*) DESC, ad_id)::INT
            AS ad_rank,
        count(*) AS click_count
    FROM allowed_clicks
    GROUP BY date_key, province, ad_id
    QUALIFY ad_rank <= 3
),
last_hour_trend AS (
    SELECT
        click_date,
        strftime(click_time, '%H') AS click_hour,
        strftime(click_time, '%M') AS click_minute,
        ad_id,
        count(*) AS click_count
    FROM allowed_clicks
    WHERE arrival_micros >= (
        SELECT (max(epoch_us(arrival_time)) // 10000000 + 1) * 10000000 - 3600000000
        FROM ad_click_log
    )
    GROUP BY ALL
)

SELECT
    date_hour,
    row_number() OVER (PARTITION BY date_hour ORDER BY md5('0:' || session_id))::INT AS draw_no,
    session_count AS hour_sessions,
    session_id, start_time, search_keywords, click_category_ids,
    step_length AS detail_rows
FROM sessions JOIN hour_quotas ON date_hour = strftime(start_time, '%Y-%m-%d_%H')
QUALIFY draw_no <= hour_quota

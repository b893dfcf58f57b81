SELECT
    sex, age_band, category_id,
    row_number() OVER (
        PARTITION BY sex, age_band
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS category_rank,
    click_count, order_count, pay_count
FROM (
    SELECT
        sex, age_band, category_id,
        count(*) FILTER (stage = 'click') AS click_count,
        count(*) FILTER (stage = 'order') AS order_count,
        count(*) FILTER (stage = 'pay') AS pay_count
    FROM category_mentions JOIN users USING (user_id)
    GROUP BY ALL
)
QUALIFY category_rank <= 10

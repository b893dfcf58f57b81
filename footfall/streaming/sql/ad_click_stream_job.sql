WITH
kept AS (
    SELECT date_key, province, city, clicks.ad_id, count(*) AS click_count
    FROM clicks LEFT JOIN listings USING (user_id)
    WHERE origin IS NULL OR arrival_micros < epoch_us(listed_at)
    GROUP BY ALL
),
places AS (
    SELECT
        date_key, province, ad_id,
        row_number() OVER (
            PARTITION BY date_key, province ORDER BY sum(click_count) DESC, ad_id
        )::INT AS province_rank
    FROM kept
    GROUP BY date_key, province, ad_id
    QUALIFY province_rank <= 3
)
SELECT * FROM kept LEFT JOIN places USING (date_key, province, ad_id)

-- uses: user_item_rating_job
SELECT
    imei, item_id, event, rating, time,
    count(*) OVER pair AS events,
    count(DISTINCT stat_date) OVER pair AS active_days,
    max(stat_date) OVER pair AS last_day
FROM user_item_rating_job
WINDOW pair AS (PARTITION BY imei, item_id)
QUALIFY row_number() OVER (PARTITION BY imei, item_id ORDER BY rating DESC, time DESC, event) = 1

-- uses: positive_feedback
SELECT
    imei,
    item_id,
    sum(score) AS rating,
    count(*) AS events,
    min(time) AS first_time,
    max(time) AS last_time
FROM positive_feedback
GROUP BY ALL

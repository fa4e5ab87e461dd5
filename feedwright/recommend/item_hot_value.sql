-- uses: positive_feedback, listed_items
SELECT
    content_id,
    channel,
    coalesce(sum(score * 0.5 ^ ((1717977600000 - time) / 259200000)), 0) AS hot_value,
    count(DISTINCT imei) AS users,
    CAST(row_number() OVER (
        PARTITION BY channel ORDER BY round(hot_value, 9) DESC, content_id
    ) AS INT) AS channel_rank
FROM listed_items
LEFT JOIN (SELECT * FROM positive_feedback WHERE time < 1717977600000) ON item_id = content_id
GROUP BY content_id, channel

-- uses: listed_items
SELECT
    content_id, type, author_id, author_name, channel, publish_time, update_time, tag,
    '1' AS status,
    CAST(20240609 AS BIGINT) AS stat_date
FROM listed_items

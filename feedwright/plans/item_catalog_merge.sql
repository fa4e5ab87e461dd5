-- uses: item_versions
SELECT
    content_id, type, author_id, author_name, channel, publish_time, update_time, tag,
    min(stat_date) OVER (PARTITION BY content_id) AS first_seen,
    max(stat_date) OVER (PARTITION BY content_id) AS last_seen
FROM item_versions
QUALIFY precedence = 1

-- uses: judged_items, author_latest_status
SELECT
    content_id,
    author_id,
    channel,
    publish_time,
    item.update_time,
    verdict.status AS author_status,
    verdict.update_time AS verdict_time,
    outcome = 'kept' AS listed
FROM judged_items AS item
LEFT JOIN author_latest_status AS verdict USING (author_id)

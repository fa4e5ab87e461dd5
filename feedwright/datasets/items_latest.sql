-- uses: judged_items
SELECT content_id, publish_time, update_time, type, author_id, author_name, channel, tag, outcome
FROM judged_items

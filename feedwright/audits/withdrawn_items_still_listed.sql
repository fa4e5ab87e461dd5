-- uses: item_edits, listed_items
WITH newest AS (
    SELECT content_id, status AS newest_status, update_time AS newest_update_time
    FROM item_edits
    WHERE status IS NOT NULL AND length(update_time) >= 10
    QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY update_time DESC, status DESC) = 1
)
SELECT content_id, channel, update_time AS listed_update_time, newest_status, newest_update_time
FROM listed_items
JOIN newest USING (content_id)
WHERE newest_status <> 1

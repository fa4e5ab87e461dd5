-- uses: basement_items_backfill
WITH compared AS (
    SELECT
        content_id,
        CASE
            WHEN earlier.status IS NULL THEN 'added'
            WHEN later.status IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change,
        concat_ws(
            ',',
            CASE WHEN earlier.type IS DISTINCT FROM later.type THEN 'type' END,
            CASE WHEN earlier.author_id IS DISTINCT FROM later.author_id THEN 'author_id' END,
            CASE WHEN earlier.author_name IS DISTINCT FROM later.author_name THEN 'author_name' END,
            CASE WHEN earlier.channel <> later.channel THEN 'channel' END,
            CASE WHEN earlier.publish_time <> later.publish_time THEN 'publish_time' END,
            CASE WHEN earlier.update_time <> later.update_time THEN 'update_time' END,
            CASE WHEN earlier.tag IS DISTINCT FROM later.tag THEN 'tag' END
        ) AS differing,
        earlier.update_time AS old_update_time,
        later.update_time AS new_update_time
    FROM (SELECT * FROM basement_items_backfill WHERE stat_date = 20240602) AS earlier
    FULL JOIN (SELECT * FROM basement_items_backfill WHERE stat_date = 20240609) AS later
        USING (content_id)
)
SELECT
    content_id,
    change,
    CASE WHEN change = 'changed' THEN differing END AS changed_columns,
    old_update_time,
    new_update_time
FROM compared
WHERE change <> 'changed' OR differing <> ''

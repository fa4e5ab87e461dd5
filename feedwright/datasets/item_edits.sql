-- Every row of the item feed, cleaned, with its well-formed tag entries split into fields.
WITH cleaned AS (
    SELECT
        regexp_replace(content_id, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS content_id,
        type,
        author_id,
        author AS author_name,
        regexp_replace(channel, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS channel,
        regexp_replace(publish_time, '\D', '', 'g') AS publish_time,
        regexp_replace(update_time, '\D', '', 'g') AS update_time,
        tag,
        status,
        stat_date,
        [string_split(rtrim(entry, ':'), ':') FOR entry IN string_split(coalesce(tag, ''), ',')]
            AS entries
    FROM item_info
)
SELECT
    * EXCLUDE (entries),
    [fields FOR fields IN entries IF len(fields) = 3] AS tag_fields,
    list_distinct([fields[2] FOR fields IN entries IF len(fields) = 3]) AS tag_ids,
    coalesce(
        status = 1 AND content_id IS NOT NULL AND channel IS NOT NULL
        AND length(publish_time) >= 10 AND length(update_time) >= 10,
        false
    ) AS is_version
FROM cleaned

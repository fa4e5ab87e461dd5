-- The valid online edits; a lower precedence beats a higher one of the same content.
-- uses: item_edits
SELECT
    *,
    list_has_any(tag_ids, (SELECT coalesce(list(tag_id), []) FROM banned_tags)) AS has_banned_tag,
    row_number() OVER (
        PARTITION BY content_id
        ORDER BY
            publish_time DESC, update_time DESC, type DESC NULLS LAST, author_id DESC NULLS LAST,
            author_name DESC NULLS LAST, channel DESC, tag DESC NULLS LAST
    ) AS precedence
FROM item_edits
WHERE is_version

-- uses: judged_items
WITH hits AS (
    SELECT *, count(*) OVER (PARTITION BY content_id) AS reasons
    FROM (
        SELECT content_id, author_id, unnest(tag_ids) AS tag_id
        FROM judged_items
        WHERE outcome = 'banned_tag'
    )
    WHERE tag_id IN (SELECT tag_id FROM banned_tags)
)
SELECT
    tag_id,
    count(content_id) AS contents,
    count(*) FILTER (reasons = 1) AS sole_reason,
    count(DISTINCT author_id) AS authors
FROM (SELECT DISTINCT tag_id FROM banned_tags)
LEFT JOIN hits USING (tag_id)
GROUP BY tag_id

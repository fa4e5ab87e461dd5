-- Each recent content's winning version and what becomes of it on 2024-06-09.
-- uses: item_versions, banned_authors
SELECT
    *,
    CASE
        WHEN author_id IN (SELECT author_id FROM banned_authors) THEN 'banned_author'
        WHEN publish_time > '20240609235959' THEN 'unreleased'
        WHEN has_banned_tag THEN 'banned_tag'
        ELSE 'kept'
    END AS outcome
FROM item_versions
WHERE stat_date >= 20240309
QUALIFY precedence = min(precedence) OVER (PARTITION BY content_id)

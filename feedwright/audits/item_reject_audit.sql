-- uses: item_edits, item_versions, judged_items
WITH judged AS (
    SELECT
        content_id,
        CASE
            WHEN stat_date < 20240309 THEN 'too_old'
            WHEN status IS DISTINCT FROM 1 THEN 'not_online'
            WHEN content_id IS NULL OR publish_time IS NULL OR channel IS NULL THEN 'missing_field'
            ELSE 'bad_time'
        END AS verdict
    FROM item_edits
    WHERE stat_date < 20240309 OR NOT is_version
    UNION ALL
    SELECT content_id, coalesce(outcome, 'superseded')
    FROM item_versions
    LEFT JOIN judged_items USING (content_id, precedence)
    WHERE item_versions.stat_date >= 20240309
)
SELECT outcome, count(verdict) AS row_count, count(DISTINCT content_id) AS contents
FROM unnest([
    'too_old', 'not_online', 'missing_field', 'bad_time', 'superseded', 'banned_author',
    'unreleased', 'banned_tag', 'kept'
]) AS outcomes(outcome)
LEFT JOIN judged ON verdict = outcome
GROUP BY outcome

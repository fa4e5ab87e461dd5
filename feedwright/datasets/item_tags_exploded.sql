-- uses: item_edits
SELECT
    content_id,
    fields[1] || '#' || fields[2] AS tag_code,
    fields[2] AS tag_id,
    fields[3] AS tag_name,
    min(stat_date) AS first_seen,
    max(stat_date) AS last_seen
FROM (SELECT content_id, stat_date, unnest(tag_fields) AS fields FROM item_edits)
WHERE content_id IS NOT NULL
GROUP BY ALL

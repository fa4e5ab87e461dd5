-- uses: content_actions, listed_items, listed_engagement
SELECT
    regexp_replace(author_id, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS author_id,
    count(DISTINCT content_id) AS contents,
    count(DISTINCT content_id) FILTER (is_exposure) AS exposed_contents,
    count(*) FILTER (is_exposure) AS exposures,
    count(*) FILTER (is_click) AS clicks,
    count(DISTINCT device) FILTER (is_click) AS click_devices,
    count(*) FILTER (is_click) / nullif(count(*) FILTER (is_exposure), 0) AS pv_ctr,
    first(content_id ORDER BY listed_engagement.clicks DESC, content_id) FILTER (is_click)
        AS top_content_id
FROM listed_items
JOIN listed_engagement USING (content_id)
LEFT JOIN content_actions USING (content_id)
WHERE author_id IS NOT NULL
GROUP BY 1

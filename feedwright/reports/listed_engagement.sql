-- Exposures and clicks of every recommendable content.
-- uses: content_actions, listed_items
SELECT
    content_id,
    channel,
    count(*) FILTER (is_exposure) AS exposures,
    count(*) FILTER (is_click) AS clicks
FROM listed_items
LEFT JOIN content_actions USING (content_id)
GROUP BY content_id, channel

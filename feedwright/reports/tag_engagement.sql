-- uses: content_actions, listed_tags, listed_engagement
WITH tags AS (
    SELECT
        tag_id,
        count(DISTINCT content_id) AS contents,
        count(*) FILTER (is_exposure) AS exposures,
        count(*) FILTER (is_click) AS clicks,
        count(DISTINCT device) FILTER (is_click) AS click_devices,
        clicks / nullif(exposures, 0) AS pv_ctr
    FROM listed_tags
    LEFT JOIN content_actions USING (content_id)
    GROUP BY tag_id
)
SELECT
    *,
    pv_ctr / (SELECT nullif(sum(clicks), 0) / nullif(sum(exposures), 0) FROM listed_engagement)
        AS lift
FROM tags

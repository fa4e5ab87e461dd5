-- uses: content_actions, item_catalog_merge
SELECT
    concat(1 - grouping(type), 1 - grouping(channel), 1 - grouping(algo_v)) AS level,
    type,
    channel,
    algo_v,
    count(*) FILTER (is_exposure) AS exposures,
    count(*) FILTER (is_click) AS clicks,
    count(DISTINCT device) AS devices,
    clicks / nullif(exposures, 0) AS pv_ctr
FROM content_actions
LEFT JOIN item_catalog_merge USING (content_id)
WHERE is_exposure OR is_click
GROUP BY CUBE (type, channel, algo_v)
HAVING count(*) > 0

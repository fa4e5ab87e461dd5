-- uses: content_actions
SELECT
    stat_date,
    content_id,
    count(*) FILTER (is_exposure) AS exposures,
    count(DISTINCT device) FILTER (is_exposure) AS exposure_devices,
    count(*) FILTER (is_click) AS clicks,
    count(DISTINCT device) FILTER (is_click) AS click_devices,
    clicks / nullif(exposures, 0) AS pv_ctr,
    click_devices / nullif(exposure_devices, 0) AS uv_ctr
FROM content_actions
WHERE is_exposure OR is_click
GROUP BY stat_date, content_id

-- uses: timely_actions
SELECT
    time // 3600000 * 3600000 AS hour_start,
    algo_v,
    count(*) FILTER (is_exposure) AS exposures,
    count(DISTINCT device) FILTER (is_exposure) AS exposure_devices,
    count(*) FILTER (is_click) AS clicks,
    count(DISTINCT device) FILTER (is_click) AS click_devices,
    clicks / nullif(exposures, 0) AS pv_ctr
FROM timely_actions
WHERE is_exposure OR is_click
GROUP BY hour_start, algo_v

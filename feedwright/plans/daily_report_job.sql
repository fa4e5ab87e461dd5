-- uses: flat_events, report_lines
WITH counted AS (
    SELECT
        name,
        stat_date,
        name = 'app' OR bool_or(trusted AND is_exposure AND algo = name) AS has_exposures,
        name = 'app' OR bool_or(trusted AND is_click AND algo = name) AS has_clicks,
        name = 'app' OR bool_or(trusted AND is_stay AND algo = name) AS has_stays,
        count(device) FILTER (belongs AND is_exposure) AS exposures,
        count(DISTINCT device) FILTER (belongs AND is_exposure) AS exposure_devices,
        count(device) FILTER (belongs AND is_click) AS clicks,
        count(DISTINCT device) FILTER (belongs AND is_click) AS click_devices,
        TRY_CAST(sum(duration) FILTER (belongs AND is_stay) AS BIGINT) AS stay_time
    FROM (SELECT *, trusted AND name IN ('app', algo) AS belongs FROM flat_events, report_lines)
    GROUP BY name, stat_date
), filled AS (
    SELECT
        name,
        CASE WHEN has_exposures THEN exposures ELSE -1 END AS pv,
        CASE WHEN has_exposures THEN exposure_devices ELSE -1 END AS pv_device,
        CASE WHEN has_clicks THEN clicks ELSE -1 END AS uv,
        CASE WHEN has_clicks THEN click_devices ELSE -1 END AS uv_device,
        CASE WHEN has_stays THEN stay_time ELSE -1 END AS duration,
        stat_date
    FROM counted
)
SELECT
    * EXCLUDE (stat_date),
    CAST(uv AS DOUBLE) / pv AS pv_ctr,
    CAST(uv_device AS DOUBLE) / pv_device AS uv_ctr,
    CAST(duration AS DOUBLE) / pv_device AS duration_pp,
    stat_date
FROM filled

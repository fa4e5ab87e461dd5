-- uses: flat_events, report_lines
WITH filled AS (
    SELECT
        name,
        CASE WHEN name = 'app' OR bool_or(is_exposure)
            THEN count(device) FILTER (is_exposure) ELSE -1 END AS pv,
        CASE WHEN name = 'app' OR bool_or(is_exposure)
            THEN count(DISTINCT device) FILTER (is_exposure) ELSE -1 END AS pv_device,
        CASE WHEN name = 'app' OR bool_or(is_click)
            THEN count(device) FILTER (is_click) ELSE -1 END AS uv,
        CASE WHEN name = 'app' OR bool_or(is_click)
            THEN count(DISTINCT device) FILTER (is_click) ELSE -1 END AS uv_device,
        CASE WHEN name = 'app' OR bool_or(is_stay)
            THEN TRY_CAST(sum(duration) FILTER (is_stay) AS BIGINT) ELSE -1 END AS duration
    FROM report_lines
    LEFT JOIN flat_events ON trusted AND name IN ('app', algo)
    GROUP BY name
)
SELECT
    *,
    CAST(uv AS DOUBLE) / pv AS pv_ctr,
    CAST(uv_device AS DOUBLE) / pv_device AS uv_ctr,
    CAST(duration AS DOUBLE) / pv_device AS duration_pp
FROM filled

-- uses: content_actions, item_catalog_merge
WITH aged AS (
    SELECT
        *,
        date_diff(
            'day',
            try_strptime(publish_time[:8], '%Y%m%d'),
            strptime(CAST(stat_date AS VARCHAR), '%Y%m%d')
        ) AS age
    FROM content_actions
    LEFT JOIN item_catalog_merge USING (content_id)
    WHERE is_exposure OR is_click
)
SELECT
    algo_v,
    CASE
        WHEN age IS NULL THEN 'unknown'
        WHEN age < 0 THEN 'unreleased'
        WHEN age = 0 THEN '0'
        WHEN age <= 2 THEN '1-2'
        WHEN age <= 6 THEN '3-6'
        WHEN age <= 29 THEN '7-29'
        ELSE '30+'
    END AS age_band,
    count(DISTINCT content_id) AS contents,
    count(*) FILTER (is_exposure) AS exposures,
    count(*) FILTER (is_click) AS clicks,
    clicks / nullif(exposures, 0) AS pv_ctr
FROM aged
GROUP BY algo_v, age_band

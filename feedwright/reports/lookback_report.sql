-- uses: flat_events
WITH periods AS (
    SELECT
        stat_date AS job_date,
        month_offset,
        day_offset,
        strptime(CAST(stat_date AS VARCHAR), '%Y%m%d') + to_days(day_offset) AS moved,
        CAST(strftime(moved + to_months(month_offset), '%Y%m%d') AS BIGINT) AS algo_date
    FROM
        (SELECT DISTINCT stat_date FROM flat_events),
        (VALUES (0, 0), (0, -6), (-1, 1)) AS offsets(month_offset, day_offset)
)
SELECT
    job_date, month_offset, day_offset, algo_date,
    count(DISTINCT device) AS active_devices,
    count(DISTINCT device) FILTER (is_click) AS click_devices,
    count(device) FILTER (is_exposure) AS exposures,
    count(device) FILTER (is_click) AS clicks
FROM periods
LEFT JOIN (SELECT * FROM flat_events WHERE trusted) ON stat_date BETWEEN algo_date AND job_date
GROUP BY ALL

-- uses: flat_events
SELECT
    stat_date,
    CASE
        WHEN time IS NULL THEN 'unreadable'
        WHEN time < 1510243200000 THEN 'before_floor'
        WHEN time >= arrival + 3600000 THEN 'future'
        WHEN time >= arrival THEN 'same_hour'
        WHEN time >= arrival - stat_hour % 100 * 3600000 THEN 'same_day'
        WHEN time >= arrival - (stat_hour % 100 + 24) * 3600000 THEN 'previous_day'
        ELSE 'older'
    END AS timing,
    count(*) AS row_count,
    count(DISTINCT device) AS devices,
    max(CASE WHEN time >= 1510243200000 THEN arrival - time END) AS max_lag_ms
FROM flat_events
GROUP BY ALL

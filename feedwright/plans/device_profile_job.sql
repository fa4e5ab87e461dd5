-- Each device's activity up to each logged day.
-- uses: flat_events
SELECT
    days.day AS stat_date,
    device,
    min(seen.stat_date) AS first_day,
    max(seen.stat_date) AS last_day,
    CAST(count(DISTINCT seen.stat_date) AS INTEGER) AS active_days,
    count(*) FILTER (is_exposure) AS exposures,
    count(*) FILTER (is_click) AS clicks,
    first(seen.pkg_ver ORDER BY stat_hour DESC, seen.pkg_ver DESC)
        FILTER (seen.pkg_ver <> '') AS pkg_ver,
    CASE
        WHEN last_day < days.day THEN 'idle'
        WHEN first_day = days.day THEN 'new'
        WHEN bool_or(arrival // 86400000 = days.number - 1) THEN 'retained'
        ELSE 'returned'
    END AS state
FROM (SELECT DISTINCT stat_date AS day, arrival // 86400000 AS number FROM flat_events) AS days
JOIN flat_events AS seen ON seen.stat_date <= days.day
WHERE device <> ''
GROUP BY days.day, device

-- uses: flat_events
WITH once AS (
    SELECT DISTINCT device, time
    FROM flat_events
    WHERE is_click AND device <> '' AND time >= 1510243200000
), bursts AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY device
            ORDER BY CAST(time AS HUGEINT) RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING
        ) AS burst
    FROM once
)
SELECT
    device,
    max(burst) AS peak_clicks,
    first(time ORDER BY burst DESC, time) AS peak_start,
    count(*) AS clicks,
    count(*) / (SELECT count(*) FROM once) AS click_share
FROM bursts
GROUP BY device
HAVING max(burst) >= 10

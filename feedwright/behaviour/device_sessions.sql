-- uses: flat_events
WITH once AS (
    SELECT DISTINCT device, time, event, content_text, is_exposure, is_click
    FROM flat_events
    WHERE device <> '' AND time >= 1510243200000
), gaps AS (
    SELECT *, time - lag(time) OVER (PARTITION BY device ORDER BY time) AS gap FROM once
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY device ORDER BY time) AS breaks
    FROM gaps
)
SELECT
    device,
    CAST(breaks + 1 AS INT) AS session_number,
    min(time) AS start_time,
    max(time) AS end_time,
    count(*) AS events,
    count(*) FILTER (is_exposure) AS exposures,
    count(*) FILTER (is_click) AS clicks
FROM numbered
GROUP BY ALL

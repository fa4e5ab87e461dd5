-- uses: timely_actions
SELECT
    shown.device,
    shown.content_id,
    shown.time AS exposure_time,
    min(click.time) AS click_time,
    count(click.time) > 0 AS clicked
FROM (SELECT * FROM timely_actions WHERE is_exposure) AS shown
LEFT JOIN (SELECT * FROM timely_actions WHERE is_click) AS click
    ON click.device = shown.device AND click.content_id = shown.content_id
    AND click.time BETWEEN shown.time AND shown.time + 1800000
GROUP BY ALL

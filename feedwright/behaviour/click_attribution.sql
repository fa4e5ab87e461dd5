-- uses: timed_actions, distinct_clicks
SELECT
    click.device,
    click.content_id,
    click.time AS click_time,
    shown.time AS exposure_time,
    click.time - shown.time AS delay_ms,
    shown.algo_v
FROM distinct_clicks AS click
LEFT JOIN (SELECT * FROM timed_actions WHERE is_exposure) AS shown
    ON shown.device = click.device AND shown.content_id = click.content_id
    AND shown.time BETWEEN click.time - 1800000 AND click.time
QUALIFY 1 = row_number() OVER (
    PARTITION BY click.device, click.content_id, click.time ORDER BY shown.time DESC, shown.algo_v
)

-- uses: distinct_clicks, item_edits
WITH versions AS (
    SELECT *, epoch_ms(try_strptime(update_time[:14], '%Y%m%d%H%M%S')) AS version_time
    FROM item_edits
    WHERE length(update_time) >= 14 AND version_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY content_id, version_time
        ORDER BY
            stat_date DESC, status DESC NULLS LAST, channel DESC NULLS LAST,
            author_id DESC NULLS LAST
    )
)
SELECT device, click.content_id, time AS click_time, version_time, status, channel, author_id
FROM distinct_clicks AS click
ASOF LEFT JOIN versions ON versions.content_id = click.content_id AND time >= version_time

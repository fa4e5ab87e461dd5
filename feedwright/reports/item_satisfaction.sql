-- How the devices that clicked a content responded to it.
-- uses: content_actions
SELECT
    content_id,
    count(*) FILTER (clicked) AS click_devices,
    count(*) FILTER (disliked) AS dislike_devices,
    median(CAST(stay AS DOUBLE)) FILTER (clicked) AS median_stay,
    avg(CAST(stay < 10000 AS INTEGER)) FILTER (clicked) AS bounce_share,
    avg(completion) FILTER (clicked) AS mean_completion,
    avg(CAST(approved AS INTEGER)) FILTER (clicked) AS approval_share
FROM (
    SELECT
        content_id,
        bool_or(is_click) AS clicked,
        bool_or(event = 'content_dislike') AS disliked,
        bool_or(event IN ('content_like', 'content_collect')) AS approved,
        max(duration) FILTER (event = 'page_stay_time' AND duration >= 1) AS stay,
        max(rate) FILTER (event = 'content_rate' AND rate BETWEEN 0 AND 1) AS completion
    FROM (
        SELECT *, TRY_CAST(regexp_extract(
            event_values['rate'], '^[\x00- ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\x00- ]*$', 1
        ) AS DOUBLE) AS rate
        FROM content_actions
    )
    WHERE device <> ''
    GROUP BY content_id, device
)
WHERE clicked OR disliked
GROUP BY content_id

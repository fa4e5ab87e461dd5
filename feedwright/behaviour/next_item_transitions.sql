-- uses: distinct_clicks
WITH steps AS (
    SELECT
        device,
        content_id,
        lead(content_id) OVER in_order AS next_content_id,
        lead(time) OVER in_order - time AS gap
    FROM distinct_clicks
    WINDOW in_order AS (PARTITION BY device ORDER BY time, content_id)
)
SELECT
    content_id,
    next_content_id,
    count(*) AS transitions,
    count(DISTINCT device) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY content_id) AS probability
FROM steps
WHERE content_id <> next_content_id AND gap <= 1800000
GROUP BY content_id, next_content_id

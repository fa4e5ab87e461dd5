-- uses: timely_actions
WITH windowed AS (
    SELECT device, content_id, (time // 3600000 - unnest(range(6))) * 3600000 AS window_start
    FROM timely_actions
    WHERE is_click
), counted AS (
    SELECT window_start, content_id, count(DISTINCT device) AS devices FROM windowed GROUP BY ALL
)
SELECT
    window_start,
    content_id,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY devices DESC, content_id) AS INT)
        AS rank,
    devices
FROM counted
QUALIFY rank <= 10

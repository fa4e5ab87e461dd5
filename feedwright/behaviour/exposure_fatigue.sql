-- uses: distinct_exposures, distinct_clicks
WITH numbered AS (
    SELECT *, least(row_number() OVER pair, 10) AS nth, lead(time) OVER pair AS next_time
    FROM distinct_exposures
    WINDOW pair AS (PARTITION BY device, content_id ORDER BY time)
), answered AS (
    SELECT
        nth,
        EXISTS (
            SELECT 1
            FROM distinct_clicks AS click
            WHERE click.device = shown.device AND click.content_id = shown.content_id
                AND shown.time BETWEEN click.time - 1800000 AND click.time
                AND (next_time IS NULL OR click.time < next_time)
        ) AS is_clicked
    FROM numbered AS shown
)
SELECT
    CAST(nth AS INT) AS nth,
    count(*) AS exposures,
    count(*) FILTER (is_clicked) AS clicked,
    clicked / exposures AS click_rate
FROM answered
GROUP BY nth

-- uses: content_actions, listed_items, report_lines
WITH shown AS (
    SELECT name, content_id, count(*) AS times
    FROM report_lines
    JOIN content_actions ON is_exposure AND name IN ('app', algo)
    GROUP BY ALL
), histogram AS (
    SELECT name, coalesce(times, 0) AS times, count(*) AS contents
    FROM (SELECT name, content_id FROM report_lines, listed_items)
    LEFT JOIN shown USING (name, content_id)
    GROUP BY ALL
), differences AS (
    SELECT name, sum(abs(one.times - other.times) * one.contents * other.contents) AS difference
    FROM histogram AS one
    JOIN histogram AS other USING (name)
    GROUP BY name
), sums AS (
    SELECT
        name,
        CAST(coalesce(sum(times) FILTER (outcome = 'kept'), 0) AS BIGINT) AS exposures,
        CAST(coalesce(sum(times) FILTER (outcome IS NULL), 0) AS BIGINT) AS outside_exposures,
        count(outcome) AS exposed_contents
    FROM report_lines
    LEFT JOIN shown USING (name)
    LEFT JOIN listed_items USING (content_id)
    GROUP BY name
)
SELECT
    sums.*,
    exposed_contents / nullif((SELECT count(*) FROM listed_items), 0) AS coverage,
    difference / nullif(2 * (SELECT count(*) FROM listed_items) * exposures, 0) AS gini
FROM sums
LEFT JOIN differences USING (name)

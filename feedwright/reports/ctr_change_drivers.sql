-- Each segment's rate and mix effect on the change in click-through since the day before.
-- uses: flat_events, item_catalog_merge
WITH counts AS (
    SELECT
        CAST(strptime(CAST(stat_date AS VARCHAR), '%Y%m%d') AS DATE) AS day,
        dimension,
        CASE dimension WHEN 'algo' THEN algo WHEN 'version' THEN pkg_ver ELSE channel END AS segment,
        count(*) FILTER (is_exposure) AS exposures,
        count(*) FILTER (is_click) AS clicks
    FROM flat_events LEFT JOIN item_catalog_merge USING (content_id),
        (VALUES ('algo'), ('version'), ('channel')) AS dimensions(dimension)
    WHERE trusted AND device IS NOT NULL AND (is_exposure OR is_click)
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        exposures / sum(exposures) OVER whole_day AS share,
        clicks / sum(exposures) OVER whole_day AS part,
        clicks / nullif(exposures, 0) AS rate
    FROM counts
    WINDOW whole_day AS (PARTITION BY day, dimension)
), compared AS (
    SELECT
        coalesce(a.day, b.day + 1) AS later_day,
        coalesce(a.dimension, b.dimension) AS dimension,
        coalesce(a.segment, b.segment) AS segment,
        coalesce(a.exposures, 0) AS exposures,
        coalesce(a.clicks, 0) AS clicks,
        coalesce((a.rate - b.rate) * (a.share + b.share) / 2, 0) AS rate_effect,
        coalesce(
            (a.share - b.share) * (a.rate + b.rate) / 2, coalesce(a.part, 0) - coalesce(b.part, 0)
        ) AS mix_effect
    FROM shares AS a FULL JOIN shares AS b
        ON a.day = b.day + 1 AND a.dimension = b.dimension
        AND a.segment IS NOT DISTINCT FROM b.segment
)
SELECT CAST(strftime(later_day, '%Y%m%d') AS BIGINT) AS stat_date, * EXCLUDE (later_day)
FROM compared
WHERE later_day IN (SELECT day FROM counts WHERE exposures > 0)
    AND later_day - 1 IN (SELECT day FROM counts WHERE exposures > 0)

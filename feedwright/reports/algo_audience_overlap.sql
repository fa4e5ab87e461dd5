-- uses: content_actions, report_lines
WITH per_device AS (
    SELECT string_agg(DISTINCT algo, ',' ORDER BY algo) AS algos, count(*) AS exposures
    FROM content_actions
    WHERE is_exposure AND algo IN (SELECT name FROM report_lines WHERE name <> 'app')
    GROUP BY device
)
SELECT algos, count(*) AS devices, CAST(sum(exposures) AS BIGINT) AS exposures
FROM per_device
GROUP BY algos

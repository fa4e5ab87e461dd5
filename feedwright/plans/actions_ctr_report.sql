-- uses: content_actions, report_lines
SELECT
    stat_date,
    name AS algo,
    place AS ord,
    CAST(count(*) FILTER (algo_v = name AND is_click) AS DOUBLE)
        / count(*) FILTER (algo_v = name AND is_exposure) AS pv_ctr,
    CAST(count(DISTINCT device) FILTER (algo_v = name AND is_click) AS DOUBLE)
        / count(DISTINCT device) FILTER (algo_v = name AND is_exposure) AS uv_ctr
FROM content_actions, report_lines
WHERE name <> 'app'
GROUP BY stat_date, name, place

-- uses: content_actions, report_lines
WITH per_device AS (
    SELECT
        algo,
        count(*) FILTER (is_exposure) AS exposures,
        count(*) FILTER (is_click) AS clicks
    FROM content_actions
    WHERE is_exposure OR is_click
    GROUP BY algo, device
), rates AS (
    SELECT algo, sum(clicks) / nullif(sum(exposures), 0) AS pv_ctr FROM per_device GROUP BY algo
), errors AS (
    SELECT
        name AS algo,
        count(exposures) AS devices,
        pv_ctr,
        sqrt(sum((clicks - pv_ctr * exposures) ^ 2) * devices / nullif(devices - 1, 0))
            / nullif(sum(exposures), 0) AS std_error
    FROM report_lines
    LEFT JOIN (SELECT * FROM per_device JOIN rates USING (algo)) ON algo = name
    WHERE name <> 'app'
    GROUP BY name, pv_ctr
)
SELECT
    own.*,
    own.pv_ctr / nullif(base.pv_ctr, 0) - 1 AS lift,
    (own.pv_ctr - base.pv_ctr) / nullif(sqrt(own.std_error ^ 2 + base.std_error ^ 2), 0) AS z_score
FROM errors AS own
JOIN errors AS base ON base.algo = 'v_ctr2'

-- uses: flat_events
WITH dated AS (
    SELECT DISTINCT device, CAST(strptime(CAST(stat_date AS VARCHAR), '%Y%m%d') AS DATE) AS visit
    FROM flat_events
), members AS (
    SELECT device, min(visit) AS first_visit FROM dated WHERE device <> '' GROUP BY device
), ages AS (
    SELECT *, CAST(unnest(range((SELECT max(visit) FROM dated) - first_visit + 1)) AS INT) AS age
    FROM members
)
SELECT
    CAST(strftime(first_visit, '%Y%m%d') AS BIGINT) AS cohort_date,
    age AS day_number,
    count(*) AS cohort_devices,
    count(visit) AS active_devices,
    count(visit) / count(*) AS retention
FROM ages
LEFT JOIN dated ON dated.device = ages.device AND visit = first_visit + age
GROUP BY first_visit, age

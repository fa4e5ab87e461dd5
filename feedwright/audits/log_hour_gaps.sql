-- uses: day_row_count
WITH hours AS (
    SELECT stat_date * 100 + unnest(range(24)) AS stat_hour FROM day_row_count
), counted AS (
    SELECT stat_hour, count(stat_date) AS row_count
    FROM hours LEFT JOIN action_log ON stat_date = stat_hour
    GROUP BY stat_hour
)
SELECT
    *,
    median(row_count) OVER (PARTITION BY stat_hour % 100) AS usual_rows,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN row_count < usual_rows / 4 THEN 'thin'
        ELSE 'normal'
    END AS state
FROM counted

-- uses: flat_events
WITH calendar AS (
    SELECT unnest(generate_series(min(midnight), max(midnight), INTERVAL 1 DAY)) AS midnight
    FROM (SELECT strptime(CAST(stat_date AS VARCHAR), '%Y%m%d') AS midnight FROM flat_events)
)
SELECT
    stat_date,
    count(stat_hour) AS raw_rows,
    count(device) FILTER (trusted AND real_content) AS row_count
FROM (SELECT CAST(strftime(midnight, '%Y%m%d') AS BIGINT) AS stat_date FROM calendar)
LEFT JOIN flat_events USING (stat_date)
GROUP BY stat_date

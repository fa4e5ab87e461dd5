-- uses: item_versions, readable_verdicts
WITH dates AS (
    SELECT
        CAST(strftime(midnight, '%Y%m%d') AS BIGINT) AS job_date,
        CAST(strftime(midnight - INTERVAL 3 MONTH, '%Y%m%d') AS BIGINT) AS history_start,
        epoch_ms(midnight + INTERVAL 1 DAY) AS day_end
    FROM generate_series(TIMESTAMP '2024-05-20', TIMESTAMP '2024-06-09', INTERVAL 1 DAY)
        AS series(midnight)
), winners AS (
    SELECT job_date, item_versions.*
    FROM dates
    JOIN item_versions ON stat_date BETWEEN history_start AND job_date
    QUALIFY precedence = min(precedence) OVER (PARTITION BY job_date, content_id)
), standing AS (
    SELECT job_date, author_id, first(status ORDER BY update_time DESC, status) AS verdict
    FROM dates
    JOIN readable_verdicts ON update_time < day_end
    GROUP BY ALL
)
SELECT
    content_id, type, author_id, author_name, channel, publish_time, update_time, tag,
    '1' AS status,
    job_date AS stat_date
FROM winners
LEFT JOIN standing USING (job_date, author_id)
ANTI JOIN blocked_authors USING (author_id)
WHERE publish_time <= job_date || '235959' AND coalesce(verdict, 1) = 1 AND NOT has_banned_tag

-- uses: readable_verdicts
WITH history AS (
    SELECT author_id, update_time, min(status) AS status FROM readable_verdicts GROUP BY ALL
), runs AS (
    SELECT
        *,
        count(*) FILTER (status = 1) OVER in_order AS run,
        lead(update_time) OVER in_order AS next_time
    FROM history
    WINDOW in_order AS (PARTITION BY author_id ORDER BY update_time)
)
SELECT
    author_id,
    min(update_time) AS banned_from,
    last(next_time ORDER BY update_time) AS banned_until,
    first(status ORDER BY update_time) AS first_status,
    count(*) AS verdicts
FROM runs
WHERE status <> 1
GROUP BY author_id, run

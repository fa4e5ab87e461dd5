-- uses: timed_actions
WITH first_shown AS (
    SELECT device, content_id, min(time) AS reached, first(algo_v ORDER BY time, algo_v) AS algo_v
    FROM timed_actions
    WHERE is_exposure
    GROUP BY ALL
), first_clicked AS (
    SELECT device, content_id, min(time) AS reached
    FROM timed_actions
    JOIN first_shown USING (device, content_id)
    WHERE is_click AND time >= first_shown.reached
    GROUP BY ALL
), first_approved AS (
    SELECT device, content_id, min(time) AS reached
    FROM timed_actions
    JOIN first_clicked USING (device, content_id)
    WHERE event IN ('content_like', 'content_collect') AND time >= first_clicked.reached
    GROUP BY ALL
), first_shared AS (
    SELECT device, content_id, min(time) AS reached
    FROM timed_actions
    JOIN first_approved USING (device, content_id)
    WHERE event = 'content_share' AND time >= first_approved.reached
    GROUP BY ALL
)
SELECT
    algo_v,
    count(*) AS shown,
    count(first_clicked.reached) AS clicked,
    count(first_approved.reached) AS approved,
    count(first_shared.reached) AS shared
FROM first_shown
LEFT JOIN first_clicked USING (device, content_id)
LEFT JOIN first_approved USING (device, content_id)
LEFT JOIN first_shared USING (device, content_id)
GROUP BY algo_v

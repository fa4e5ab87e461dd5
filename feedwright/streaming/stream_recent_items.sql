-- uses: timely_actions
SELECT
    device,
    content_id,
    CAST(row_number() OVER (PARTITION BY device ORDER BY max(time) DESC, content_id) AS INT)
        AS rank,
    max(time) AS last_click_time
FROM timely_actions
WHERE is_click
GROUP BY device, content_id
QUALIFY rank <= 20

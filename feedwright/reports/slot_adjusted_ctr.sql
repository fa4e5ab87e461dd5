-- uses: content_actions
WITH placed AS (
    SELECT
        *,
        TRY_CAST(
            regexp_extract(event_values['position'], '^[\x00- ]*([+-]?\d+)[\x00- ]*$', 1) AS BIGINT
        ) AS slot
    FROM content_actions
    WHERE (is_exposure OR is_click) AND slot >= 1
), rated AS (
    SELECT *, count_if(is_click) OVER by_slot / count_if(is_exposure) OVER by_slot AS slot_rate
    FROM placed
    WINDOW by_slot AS (PARTITION BY slot)
)
SELECT
    content_id,
    count(*) FILTER (is_exposure) AS exposures,
    count(*) FILTER (is_click) AS clicks,
    coalesce(sum(slot_rate) FILTER (is_exposure), 0) AS expected_clicks,
    clicks / nullif(expected_clicks, 0) AS appeal
FROM rated
GROUP BY content_id

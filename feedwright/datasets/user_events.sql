-- uses: flat_events
WITH candidates AS (
    SELECT android_id AS imei, * FROM flat_events
    UNION ALL
    SELECT ios_id AS imei, * FROM flat_events
), cleaned AS (
    SELECT
        imei,
        content_id,
        regexp_replace(event, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS event,
        coalesce(nullif(event_values['rate'], 'inf'), '0') AS rate,
        time,
        stat_date
    FROM candidates
)
SELECT *
FROM cleaned
WHERE imei <> '' AND content_id <> '' AND time >= 1510243200000
    AND event IN (SELECT event_name FROM event_scores)
    AND TRY_CAST(
        regexp_extract(
            rate, '^[\x00- ]*([+-]?(Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?))[\x00- ]*$', 1
        ) AS DOUBLE
    ) >= 0

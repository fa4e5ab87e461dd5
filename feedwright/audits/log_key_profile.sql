WITH named AS (
    SELECT *, event_infos['_name_'] AS event_name, count(*) OVER (PARTITION BY event_name) AS total
    FROM action_log
), maps AS (
    SELECT event_name, total, stat_date, 'platform' AS map_name, platform AS pairs FROM named
    UNION ALL
    SELECT event_name, total, stat_date, 'event_infos', event_infos FROM named
    UNION ALL
    SELECT event_name, total, stat_date, 'event_values', event_values FROM named
), unpacked AS (
    SELECT * EXCLUDE (pairs), unnest(map_keys(pairs)) AS map_key, unnest(map_values(pairs)) AS held
    FROM maps
)
SELECT
    event_name,
    map_name,
    map_key,
    count(*) AS entries,
    count(*) - count(held) AS null_values,
    count(*) FILTER (regexp_full_match(held, '[\x00- ]*')) AS blank_values,
    count(TRY_CAST(regexp_extract(held, '^[\x00- ]*([+-]?\d+)[\x00- ]*$', 1) AS BIGINT))
        AS integer_values,
    CAST(max(length(held)) AS INT) AS max_length,
    min(stat_date) // 100 AS first_day,
    max(stat_date) // 100 AS last_day,
    count(held) / max(total) AS fill_rate
FROM unpacked
GROUP BY ALL

-- The event log as plain columns.
SELECT
    pkg_ver,
    coalesce(pkg_ver >= '1.0.7', false) AS trusted,
    log.stat_date AS stat_hour,
    log.stat_date // 100 AS stat_date,
    epoch_ms(strptime(CAST(log.stat_date AS VARCHAR), '%Y%m%d%H')) AS arrival,
    platform['_umid_'] AS device,
    lower(regexp_replace(platform['_imei_'], '^[\x00- ]+|[\x00- ]+$', '', 'g')) AS android_id,
    lower(regexp_replace(platform['_ios_uuid_'], '^[\x00- ]+|[\x00- ]+$', '', 'g')) AS ios_id,
    event_infos['_name_'] AS event,
    coalesce(event IN ('content_exposure', 'channel_item_exposure'), false) AS is_exposure,
    coalesce(event = 'content_click', false) AS is_click,
    TRY_CAST(
        regexp_extract(event_infos['_time_'], '^[\x00- ]*([+-]?\d+)[\x00- ]*$', 1) AS BIGINT
    ) AS time,
    event_values,
    event_values['content_id'] AS content_text,
    regexp_replace(content_text, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS content_id,
    TRY_CAST(regexp_extract(content_id, '^([+-]?\d+)(\.\d+)?$', 1) AS BIGINT) IS NOT NULL
        AS numeric_content,
    numeric_content AND regexp_matches(content_id, '[1-9]') AS real_content,
    event_values['algoVersion'] AS algo,
    CASE WHEN algo IS NULL OR algo IN ('', 'null') THEN 'unk' ELSE algo END AS algo_v,
    event_values['page_name'] AS page_name,
    coalesce(
        event = 'page_stay_time'
        AND page_name IN ('page_main_command', 'Page_video_details', 'Page_graphic_details'),
        false
    ) AS is_stay,
    TRY_CAST(
        regexp_extract(event_values['duration'], '^[\x00- ]*([+-]?\d+)(\.\d+)?[\x00- ]*$', 1)
        AS BIGINT
    ) AS duration
FROM action_log AS log

WITH numbered AS (
    SELECT *, regexp_extract(content_id, '^[\x00- ]*([+-]?\d+)(\.\d+)?[\x00- ]*$', 1) AS whole_part
    FROM action_detail
)
SELECT
    umid AS imei,
    coalesce(nullif(nullif(misc_map['algoVersion'], ''), 'null'), 'unk') AS algo_v,
    content_id,
    event_name AS actions,
    coalesce(
        CASE key1 WHEN 'content_id' THEN content_id ELSE misc_map[key1] END
        || ':'
        || CASE key2 WHEN '1' THEN '1' WHEN 'content_id' THEN content_id ELSE misc_map[key2] END,
        'null'
    ) AS actions_value,
    stat_hour // 100 AS stat_date
FROM numbered
LEFT JOIN event_config USING (event_name)
WHERE umid IS NOT NULL AND numbered.imei <> '0'
    AND TRY_CAST(whole_part AS BIGINT) IS NOT NULL AND regexp_matches(content_id, '[1-9]')

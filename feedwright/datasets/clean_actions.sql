-- Content actions in the layout of the action table.
-- uses: content_actions
SELECT
    device AS imei,
    algo_v,
    content_text AS content_id,
    event AS actions,
    coalesce(
        event_values[key1] || ':' || CASE WHEN key2 = '1' THEN '1' ELSE event_values[key2] END,
        'null'
    ) AS actions_value,
    stat_hour,
    stat_date
FROM content_actions
LEFT JOIN event_config ON event_name = event

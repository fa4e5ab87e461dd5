-- Positive events of real users on real contents, with resends once.
-- uses: user_events
SELECT DISTINCT imei, content_id AS item_id, event, time, score
FROM user_events
JOIN event_scores ON event_name = event
WHERE score > 0
    AND trim(imei, '0-') <> ''
    AND TRY_CAST(regexp_extract(content_id, '^([+-]?\d+)(\.\d+)?$', 1) AS BIGINT) IS NOT NULL
    AND regexp_matches(content_id, '[1-9]')

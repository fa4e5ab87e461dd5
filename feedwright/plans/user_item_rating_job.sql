-- uses: user_events
SELECT imei, content_id AS item_id, event, score AS rating, time, stat_date
FROM user_events
JOIN event_scores ON event_name = event

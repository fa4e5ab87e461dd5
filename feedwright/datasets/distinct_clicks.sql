-- Timed clicks, with resends once.
-- uses: timed_actions
SELECT DISTINCT device, content_id, time FROM timed_actions WHERE is_click

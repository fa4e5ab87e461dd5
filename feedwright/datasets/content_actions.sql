-- Trusted events of a device on a real content.
-- uses: flat_events
SELECT * FROM flat_events WHERE trusted AND device IS NOT NULL AND real_content

-- Content actions that can be placed on a device's timeline.
-- uses: content_actions
SELECT * FROM content_actions WHERE device <> '' AND time >= 1510243200000

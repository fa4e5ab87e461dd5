-- Content actions whose own time lies within a day of their hour of arrival.
-- uses: content_actions
SELECT *
FROM content_actions
WHERE device <> '' AND time BETWEEN arrival - 86400000 AND arrival + 86400000

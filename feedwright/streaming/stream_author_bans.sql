-- uses: author_latest_status
SELECT *, status <> 1 OR author_id IN (SELECT author_id FROM blocked_authors) AS banned
FROM author_latest_status

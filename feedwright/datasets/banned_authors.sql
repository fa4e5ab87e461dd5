-- uses: author_latest_status
SELECT author_id FROM author_latest_status WHERE status <> 1
UNION
SELECT author_id FROM blocked_authors

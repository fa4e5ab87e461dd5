-- uses: readable_verdicts
SELECT author_id, status, update_time
FROM readable_verdicts
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY update_time DESC, status) = 1

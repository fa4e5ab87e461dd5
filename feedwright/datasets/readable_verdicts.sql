-- Verdicts with an author, an integer status and an integer time.
SELECT *
FROM (
    SELECT
        regexp_replace(author_id, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS author_id,
        TRY_CAST(regexp_extract(author_status, '^[\x00- ]*([+-]?\d+)[\x00- ]*$', 1) AS BIGINT)
            AS status,
        TRY_CAST(regexp_extract(update_time, '^[\x00- ]*([+-]?\d+)[\x00- ]*$', 1) AS BIGINT)
            AS update_time
    FROM author_status
)
WHERE author_id IS NOT NULL AND status IS NOT NULL AND update_time IS NOT NULL

-- uses: flat_events
SELECT
    stat_date,
    CASE
        WHEN NOT trusted THEN 'old_version'
        WHEN device IS NULL THEN 'no_device'
        WHEN content_id IS NULL THEN 'no_content'
        WHEN NOT numeric_content THEN 'bad_content'
        WHEN NOT real_content THEN 'zero_content'
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY stat_date) AS share
FROM flat_events
GROUP BY stat_date, outcome

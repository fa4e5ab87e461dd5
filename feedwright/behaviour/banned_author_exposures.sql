-- uses: distinct_exposures, item_catalog_merge, author_ban_periods
SELECT
    ban.author_id,
    banned_from,
    count(*) AS exposures,
    count(DISTINCT device) AS devices,
    count(DISTINCT content_id) AS contents,
    max(time) AS last_exposure_time
FROM distinct_exposures
JOIN item_catalog_merge AS item USING (content_id)
JOIN author_ban_periods AS ban
    ON ban.author_id = regexp_replace(item.author_id, '^[\x00- ]+|[\x00- ]+$', '', 'g')
WHERE time >= banned_from AND (banned_until IS NULL OR time < banned_until)
GROUP BY ALL

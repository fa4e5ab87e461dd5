-- uses: flat_events
WITH RECURSIVE sightings AS (
    SELECT DISTINCT [
        CASE WHEN trim(device, '0-') <> '' THEN 'umid:' || device END,
        CASE WHEN trim(android_id, '0-') <> '' THEN 'imei:' || android_id END,
        CASE WHEN trim(ios_id, '0-') <> '' THEN 'ios_uuid:' || ios_id END
    ] AS ids
    FROM flat_events
), links AS (
    SELECT DISTINCT one, other
    FROM (SELECT one, unnest(ids) AS other FROM (SELECT unnest(ids) AS one, ids FROM sightings))
    WHERE one IS NOT NULL AND other IS NOT NULL
), reachable(id, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT other, origin FROM reachable JOIN links ON one = id WHERE other > origin
)
SELECT
    split_part(id, ':', 1) AS id_type,
    substr(id, strpos(id, ':') + 1) AS id_value,
    min(origin) AS group_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY id

-- uses: basement_actions_job, user_item_rating_job, device_identity_groups, burst_click_devices
WITH flagged AS (
    SELECT DISTINCT if(id_type = 'umid', 'actions', 'ratings') AS table_name, id_value AS imei
    FROM device_identity_groups
    WHERE group_id IN (
        SELECT group_id
        FROM device_identity_groups
        JOIN burst_click_devices ON id_type = 'umid' AND id_value = device
    )
), stored AS (
    SELECT 'actions' AS table_name, stat_date, imei FROM basement_actions_job
    UNION ALL
    SELECT 'ratings', stat_date, imei FROM user_item_rating_job
)
SELECT
    table_name,
    stat_date,
    count(*) - count(flagged.imei) AS kept_rows,
    count(flagged.imei) AS removed_rows,
    count(DISTINCT stored.imei) - count(DISTINCT flagged.imei) AS kept_ids,
    count(DISTINCT flagged.imei) AS removed_ids
FROM stored
LEFT JOIN flagged USING (table_name, imei)
GROUP BY ALL

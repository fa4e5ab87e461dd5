-- uses: basement_actions_job, daily_report_job, user_item_rating_job, basement_items_job
SELECT table_name, stat_date, count(*) AS row_count, count(DISTINCT subject) AS distinct_keys
FROM (
    SELECT 'actions' AS table_name, stat_date, content_id AS subject FROM basement_actions_job
    UNION ALL
    SELECT 'report', stat_date, name FROM daily_report_job
    UNION ALL
    SELECT 'ratings', stat_date, item_id FROM user_item_rating_job
    UNION ALL
    SELECT 'items', stat_date, content_id FROM basement_items_job
)
GROUP BY ALL

-- uses: basement_items_job
SELECT * EXCLUDE (stat_date) FROM basement_items_job

-- uses: clean_actions
SELECT * EXCLUDE (stat_hour) FROM clean_actions

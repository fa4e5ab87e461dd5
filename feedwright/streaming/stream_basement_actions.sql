-- uses: clean_actions
SELECT * FROM clean_actions

-- The recommendable contents.
-- uses: judged_items
SELECT * FROM judged_items WHERE outcome = 'kept'

-- The distinct tag ids of each recommendable content.
-- uses: listed_items
SELECT content_id, unnest(tag_ids) AS tag_id FROM listed_items

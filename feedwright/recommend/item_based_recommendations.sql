-- uses: user_item_rating_matrix, item_similarity, listed_items
WITH scored AS (
    SELECT imei, neighbour_id AS item_id, sum(rating * similarity) AS score, count(*) AS sources
    FROM user_item_rating_matrix
    JOIN item_similarity USING (item_id)
    WHERE neighbour_id IN (SELECT content_id FROM listed_items)
    GROUP BY imei, neighbour_id
)
SELECT
    imei,
    item_id,
    CAST(row_number() OVER (PARTITION BY imei ORDER BY round(score, 9) DESC, item_id) AS INT)
        AS rank,
    score,
    sources
FROM scored
ANTI JOIN user_item_rating_matrix USING (imei, item_id)
QUALIFY rank <= 20

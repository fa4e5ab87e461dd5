-- uses: user_item_rating_matrix, listed_tags
WITH affinities AS (
    SELECT imei, tag_id, sum(rating) AS affinity
    FROM user_item_rating_matrix
    JOIN listed_tags ON content_id = item_id
    GROUP BY ALL
)
SELECT
    imei,
    tag_id,
    CAST(row_number() OVER (PARTITION BY imei ORDER BY round(affinity, 9) DESC, tag_id) AS INT)
        AS rank,
    affinity,
    affinity / sum(affinity) OVER (PARTITION BY imei) AS weight
FROM affinities
QUALIFY rank <= 10

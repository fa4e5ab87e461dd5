-- uses: listed_tags, item_hot_value, user_tag_profile, user_item_rating_matrix
WITH hot_lists AS (
    SELECT tag_id, content_id AS item_id, hot_value
    FROM listed_tags
    JOIN item_hot_value USING (content_id)
    QUALIFY 50 >= row_number() OVER (
        PARTITION BY tag_id ORDER BY round(hot_value, 9) DESC, content_id
    )
), scored AS (
    SELECT imei, item_id, sum(weight * ln(2 + hot_value)) AS score
    FROM user_tag_profile
    JOIN hot_lists USING (tag_id)
    GROUP BY ALL
)
SELECT
    imei,
    item_id,
    CAST(row_number() OVER (PARTITION BY imei ORDER BY round(score, 9) DESC, item_id) AS INT)
        AS rank,
    score
FROM scored
ANTI JOIN user_item_rating_matrix USING (imei, item_id)
QUALIFY rank <= 20

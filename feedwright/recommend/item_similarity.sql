-- uses: user_item_rating_matrix
WITH rated AS (
    SELECT imei, item_id, count(*) OVER (PARTITION BY item_id) AS audience
    FROM user_item_rating_matrix
), pairs AS (
    SELECT
        one.item_id,
        other.item_id AS neighbour_id,
        count(*) AS common_users,
        count(*) / sqrt(max(one.audience * other.audience)) AS similarity
    FROM rated AS one
    JOIN rated AS other ON one.imei = other.imei AND one.item_id <> other.item_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT
    item_id,
    neighbour_id,
    CAST(row_number() OVER (
        PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbour_id
    ) AS INT) AS rank,
    common_users,
    similarity
FROM pairs
QUALIFY rank <= 20

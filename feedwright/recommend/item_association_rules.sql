-- uses: user_item_rating_matrix
WITH rated AS (
    SELECT imei, item_id, count(*) OVER (PARTITION BY item_id) AS holders
    FROM user_item_rating_matrix
    QUALIFY holders >= 5
), antecedents AS (
    SELECT imei, item_id AS first_id, item_id AS second_id, item_id AS antecedent, holders
    FROM rated
    UNION ALL
    SELECT
        one.imei,
        one.item_id,
        other.item_id,
        one.item_id || ',' || other.item_id,
        count(*) OVER (PARTITION BY one.item_id, other.item_id) AS pair_holders
    FROM rated AS one
    JOIN rated AS other ON one.imei = other.imei AND one.item_id < other.item_id
    QUALIFY pair_holders >= 5
), rules AS (
    SELECT
        antecedent,
        item_id AS consequent,
        count(*) AS users,
        count(*) / max(antecedents.holders) AS confidence,
        max(rated.holders) AS consequent_holders
    FROM antecedents
    JOIN rated USING (imei)
    WHERE item_id NOT IN (first_id, second_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (consequent_holders),
    confidence / (consequent_holders / (SELECT count(DISTINCT imei) FROM user_item_rating_matrix))
        AS lift
FROM rules
WHERE users >= 5 AND confidence >= 0.5

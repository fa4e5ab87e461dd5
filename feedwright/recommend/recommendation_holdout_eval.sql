-- uses: positive_feedback, user_item_rating_matrix
WITH training AS (
    SELECT imei, item_id, sum(score) AS rating, count(*) OVER (PARTITION BY item_id) AS audience
    FROM positive_feedback
    WHERE time < 1717632000000
    GROUP BY imei, item_id
), targets AS (
    SELECT imei, item_id
    FROM user_item_rating_matrix
    WHERE first_time >= 1717632000000 AND imei IN (SELECT imei FROM training)
), judged AS (
    SELECT imei, count(*) AS wanted FROM targets GROUP BY imei
), neighbours AS (
    SELECT
        one.item_id,
        other.item_id AS neighbour_id,
        count(*) / sqrt(max(one.audience * other.audience)) AS similarity
    FROM training AS one
    JOIN training AS other ON one.imei = other.imei AND one.item_id <> other.item_id
    GROUP BY one.item_id, other.item_id
    HAVING count(*) >= 2
    QUALIFY 20 >= row_number() OVER (
        PARTITION BY one.item_id ORDER BY round(similarity, 9) DESC, other.item_id
    )
), scored AS (
    SELECT 'item_based' AS method, imei, neighbour_id AS item_id, sum(rating * similarity) AS score
    FROM training
    JOIN neighbours USING (item_id)
    GROUP BY imei, neighbour_id
    UNION ALL
    SELECT 'popular', imei, item_id, audience
    FROM judged, (SELECT DISTINCT item_id, audience FROM training)
), lists AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY method, imei ORDER BY round(score, 9) DESC, item_id) AS place
    FROM scored
    ANTI JOIN training USING (imei, item_id)
    QUALIFY place <= 10
), found AS (
    SELECT method, imei, count(*) AS hits, sum(1 / log2(place + 1)) AS gain
    FROM lists
    JOIN targets USING (imei, item_id)
    GROUP BY ALL
), per_user AS (
    SELECT
        method,
        wanted,
        coalesce(hits, 0) AS hits,
        coalesce(gain, 0) / list_sum([1 / log2(n + 2) FOR n IN range(least(wanted, 10))]) AS ndcg
    FROM (SELECT *, unnest(['popular', 'item_based']) AS method FROM judged)
    LEFT JOIN found USING (method, imei)
)
SELECT
    method,
    count(wanted) AS users,
    avg(sign(hits)) AS hit_rate,
    avg(hits / 10) AS "precision",
    avg(hits / wanted) AS recall,
    avg(ndcg) AS ndcg
FROM unnest(['popular', 'item_based']) AS methods(method)
LEFT JOIN per_user USING (method)
GROUP BY method

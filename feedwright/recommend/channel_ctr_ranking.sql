-- uses: listed_engagement
WITH smoothed AS (
    SELECT
        *,
        coalesce(sum(clicks) OVER peers / nullif(sum(exposures) OVER peers, 0), 0) AS prior_rate,
        (clicks + 50 * prior_rate) / (exposures + 50) AS smoothed_ctr
    FROM listed_engagement
    WINDOW peers AS (PARTITION BY channel)
)
SELECT
    channel,
    content_id,
    CAST(row_number() OVER (
        PARTITION BY channel ORDER BY round(smoothed_ctr, 9) DESC, content_id
    ) AS INT) AS rank,
    exposures,
    clicks,
    smoothed_ctr
FROM smoothed
QUALIFY rank <= 50

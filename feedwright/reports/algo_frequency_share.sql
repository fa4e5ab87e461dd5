-- uses: content_actions
SELECT
    stat_date,
    algo_v,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY stat_date) AS share
FROM content_actions
GROUP BY stat_date, algo_v

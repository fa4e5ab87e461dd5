-- uses: content_actions, report_lines
SELECT
    stat_date,
    event AS actions,
    count(*) AS row_count,
    CAST(sum(count(*)) OVER (PARTITION BY stat_date) AS BIGINT) AS day_total
FROM content_actions
JOIN report_lines ON name = algo AND name <> 'app'
GROUP BY stat_date, event

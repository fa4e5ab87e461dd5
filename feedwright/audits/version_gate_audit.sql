-- uses: flat_events
SELECT
    pkg_ver,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER () AS share,
    count(DISTINCT device) AS devices,
    bool_or(trusted) AS passes_text,
    list_resize(
        CAST(
            string_split('0' || regexp_extract(coalesce(pkg_ver, ''), '^\d+(\.\d+){0,2}'), '.')
            AS DOUBLE[]
        ),
        3,
        0
    ) >= [1, 0, 7] AS passes_numeric
FROM flat_events
GROUP BY pkg_ver

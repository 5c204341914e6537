WITH marked AS (
    SELECT *,
        min(daydate) FILTER (NOT is_zero) OVER (
            PARTITION BY storeid, itemsku ORDER BY daydate DESC) AS ended_on
    FROM last_rows
    WHERE boh IS NOT NULL
)
SELECT storeid, itemsku,
    row_number() OVER (PARTITION BY storeid, itemsku ORDER BY min(daydate))::INTEGER AS episode_no,
    min(daydate) AS start_date,
    max(daydate) AS last_zero_date,
    count(*)::INTEGER AS zero_days,
    ended_on,
    (ended_on - min(daydate))::INTEGER AS duration_days
FROM marked
WHERE is_zero
GROUP BY storeid, itemsku, ended_on

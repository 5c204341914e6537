WITH steps AS (
    SELECT *,
        daydate - lag(daydate) OVER (PARTITION BY storeid, itemsku ORDER BY daydate) - 1 AS gap
    FROM last_rows
)
SELECT storeid, itemsku,
    min(daydate) AS first_date,
    max(daydate) AS last_date,
    count(*)::INTEGER AS days_present,
    coalesce(sum(gap), 0)::INTEGER AS days_missing,
    coalesce(max(gap), 0)::INTEGER AS longest_gap,
    count(*) = (SELECT max(daydate) - min(daydate) + 1 FROM stock) AS complete
FROM steps
GROUP BY storeid, itemsku

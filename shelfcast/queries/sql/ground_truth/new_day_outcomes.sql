WITH dated AS (
    SELECT *, min(daydate) FILTER (boh = 0) OVER (PARTITION BY storeid, itemsku) - daydate AS days
    FROM merged
)
SELECT storeid, itemsku, daydate,
    coalesce(always_zero, false) AS overridden,
    if(days >= 0, days, NULL) AS actual,
    date_trunc('week', daydate)::DATE AS week_start
FROM dated LEFT JOIN series USING (storeid, itemsku)
WHERE daydate > DATE '2024-11-30'

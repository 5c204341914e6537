WITH recent AS (
    SELECT *, min(daydate) FILTER (boh = 0) OVER (PARTITION BY storeid, itemsku) - daydate AS days
    FROM (SELECT *, max(daydate) OVER () AS window_end FROM merged)
    WHERE daydate > window_end - 30
)
SELECT storeid, itemsku, daydate, days FROM recent WHERE days >= 0 AND daydate > window_end - 5

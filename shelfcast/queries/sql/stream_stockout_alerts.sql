WITH risky AS (
    SELECT *,
        daydate - dense_rank() OVER (PARTITION BY storeid, itemsku ORDER BY daydate)::INTEGER AS run
    FROM issued
    WHERE days <= 3
)
SELECT storeid, itemsku,
    min(daydate) AS first_date,
    max(daydate) AS last_date,
    count(*) AS forecasts,
    min(daydate + days) AS risk_date
FROM risky
GROUP BY storeid, itemsku, run

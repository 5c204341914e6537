WITH shelves AS (
    SELECT storeid, itemsku, aisle, section, positionnumber FROM last_rows
    QUALIFY daydate = max(daydate) OVER (PARTITION BY storeid, itemsku)
)
SELECT storeid, itemsku,
    row_number() OVER (PARTITION BY storeid ORDER BY daydate + days, itemsku) AS priority,
    daydate + days AS risk_date,
    aisle, section, positionnumber
FROM last_forecasts LEFT JOIN shelves USING (storeid, itemsku)

SELECT storeid, itemsku, daydate,
    avg(merged.boh) OVER (PARTITION BY storeid, itemsku ORDER BY daydate ROWS 6 PRECEDING)
        AS boh_mean_7,
    coalesce(always_zero, false) AS overridden,
    merged.boh / nullif(avg_sales_last7, 0) AS cover
FROM merged
LEFT JOIN winners USING (storeid, itemsku, daydate)
LEFT JOIN series USING (storeid, itemsku)
QUALIFY daydate > DATE '2024-11-30'

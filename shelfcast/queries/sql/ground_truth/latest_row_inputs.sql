SELECT storeid, itemsku, daydate, row_id,
    always_zero AS overridden,
    boh / nullif(avg_sales_last7, 0) AS cover
FROM last_rows JOIN series USING (storeid, itemsku)
QUALIFY daydate = max(daydate) OVER (PARTITION BY storeid, itemsku)

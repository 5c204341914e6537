SELECT storeid, itemsku,
    count(sales)::INTEGER AS selling_days,
    (count(*) FILTER (sales = 0))::INTEGER AS idle_days,
    avg(sales) AS mean_sales,
    stddev_samp(sales) AS std_sales,
    CASE WHEN mean_sales > 0 THEN std_sales / mean_sales END AS variation
FROM (
    SELECT *, if(boh > 0 AND NOT isnan(salesquantity), salesquantity, NULL) AS sales FROM last_rows
)
GROUP BY storeid, itemsku

SELECT dept AS department,
    (isodow(daydate) - 1)::INTEGER AS day_of_week,
    (daydate BETWEEN DATE '2024-11-28' AND DATE '2024-11-30')::INTEGER AS is_holiday,
    count(*) AS snapshots,
    count(*) FILTER (is_zero) AS zero_snapshots,
    avg(is_zero::INTEGER) AS stockout_rate,
    avg(if(isnan(salesquantity), NULL, salesquantity)) AS mean_sales
FROM last_rows
WHERE boh IS NOT NULL
GROUP BY ALL

SELECT count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE inventory_daily))::INTEGER AS column_count,
    count(DISTINCT itemsku) AS sku_count,
    count(DISTINCT storeid) AS store_count,
    (SELECT count(*) FROM series) AS series_count,
    min(daydate) AS first_date,
    max(daydate) AS last_date,
    count(*) FILTER (is_zero) AS zero_rows,
    count(*) FILTER (boh < 0) AS negative_rows,
    count(*) - count(boh) AS missing_rows,
    (SELECT count(*) FROM series WHERE always_zero) AS always_zero_series,
    (SELECT count(*) FROM series WHERE oos_date IS NULL) AS never_zero_series,
    count(*) - (SELECT count(*) FROM last_rows) AS surplus_rows
FROM stock

SELECT dept, daydate,
    count(*) AS row_count,
    count(DISTINCT itemsku) AS skus,
    count(DISTINCT itemsku) FILTER (is_zero) AS skus_out
FROM stock
GROUP BY CUBE (dept, daydate)

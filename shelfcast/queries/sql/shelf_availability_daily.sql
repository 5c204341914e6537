SELECT storeid, daydate,
    count(*) AS skus,
    count(boh) AS known,
    count(*) FILTER (boh > 0) AS in_stock,
    count(*) FILTER (is_zero) AS out_of_stock,
    avg((boh > 0)::INTEGER) AS availability
FROM last_rows
GROUP BY ALL

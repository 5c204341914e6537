SELECT storeid, dept AS department, daydate,
    count(*) AS skus,
    count(boh) AS known,
    count(*) FILTER (boh > 0) AS in_stock,
    avg((boh > 0)::INTEGER) AS availability
FROM winners
GROUP BY ALL

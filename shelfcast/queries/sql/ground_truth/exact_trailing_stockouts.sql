SELECT d.storeid, d.daydate, count(z.row_id) AS zero_rows, count(DISTINCT z.itemsku) AS skus_out
FROM (SELECT DISTINCT storeid, daydate FROM stock) d
LEFT JOIN stock z ON z.storeid = d.storeid AND z.is_zero
    AND z.daydate BETWEEN d.daydate - 6 AND d.daydate
GROUP BY ALL

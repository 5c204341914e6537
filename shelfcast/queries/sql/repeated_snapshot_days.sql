SELECT storeid, itemsku, daydate,
    count(*) AS copies,
    max(row_id) AS last_row_id,
    min(boh) AS min_boh,
    max(boh) AS max_boh,
    count(DISTINCT coalesce(boh, 'NaN')) > 1 AS conflicting,
    count(DISTINCT is_zero) > 1 AS zero_disputed
FROM stock
GROUP BY ALL
HAVING count(*) > 1

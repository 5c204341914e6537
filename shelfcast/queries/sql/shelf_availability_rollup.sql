SELECT date_trunc('week', daydate)::DATE AS week_start, grain,
    if(grain = 'chain', NULL, r.storeid) AS storeid,
    if(grain IN ('aisle', 'department'), dept, NULL) AS department,
    if(grain = 'aisle', r.aisle, NULL) AS aisle,
    count(*) AS snapshots,
    count(*) FILTER (boh > 0) AS in_stock,
    avg((boh > 0)::INTEGER) AS availability,
    count(DISTINCT itemsku) FILTER (is_zero) AS skus_out
FROM (SELECT *, unnest(['aisle', 'department', 'store', 'chain']) AS grain FROM last_rows) r
WHERE boh IS NOT NULL
GROUP BY ALL

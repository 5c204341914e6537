WITH known AS (
    SELECT storeid, itemsku, daydate, is_zero,
        if(isnan(salesquantity), NULL, salesquantity) AS sold,
        if(isnan(currentboh), NULL, currentboh) AS on_shelf,
        if(isnan(mdq), NULL, mdq) AS display
    FROM last_rows
)
SELECT s.storeid, s.itemsku, s.daydate,
    avg(e.sold) FILTER (s.daydate - e.daydate BETWEEN 1 AND 7) AS avg_sales_last7,
    avg(e.sold) FILTER (s.daydate - e.daydate BETWEEN 8 AND 50) AS avg_sales_50to8,
    count(*) FILTER (e.is_zero AND s.daydate - e.daydate BETWEEN 1 AND 28) AS ooscount,
    (min(s.daydate - e.daydate) FILTER (e.sold > 0))::DOUBLE AS dayssincelastsale,
    (s.on_shelf > 0)::BIGINT AS positivebohflag,
    (s.on_shelf > s.display)::BIGINT AS bohgtmdqflag
FROM known s
JOIN known e ON e.storeid = s.storeid AND e.itemsku = s.itemsku AND e.daydate <= s.daydate
GROUP BY s.storeid, s.itemsku, s.daydate, s.on_shelf, s.display

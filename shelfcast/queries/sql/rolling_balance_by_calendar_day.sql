SELECT storeid, itemsku, daydate,
    avg(boh) OVER last_3 AS boh_mean_3,
    coalesce(stddev_samp(boh) OVER last_3, 0) AS boh_std_3,
    avg(boh) OVER last_7 AS boh_mean_7,
    coalesce(stddev_samp(boh) OVER last_7, 0) AS boh_std_7,
    count(boh) OVER last_7::INTEGER AS days_used_7
FROM last_rows
WINDOW last_3 AS (PARTITION BY storeid, itemsku ORDER BY daydate RANGE INTERVAL 2 DAYS PRECEDING),
    last_7 AS (PARTITION BY storeid, itemsku ORDER BY daydate RANGE INTERVAL 6 DAYS PRECEDING)

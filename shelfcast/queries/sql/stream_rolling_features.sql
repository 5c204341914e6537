SELECT storeid, itemsku, daydate,
    avg(boh) OVER last_3 AS boh_mean_3,
    coalesce(stddev_samp(boh) OVER last_3, 0) AS boh_std_3,
    avg(boh) OVER last_7 AS boh_mean_7,
    coalesce(stddev_samp(boh) OVER last_7, 0) AS boh_std_7
FROM merged
WINDOW last_3 AS (PARTITION BY storeid, itemsku ORDER BY daydate ROWS 2 PRECEDING),
    last_7 AS (PARTITION BY storeid, itemsku ORDER BY daydate ROWS 6 PRECEDING)
QUALIFY daydate > DATE '2024-11-30'

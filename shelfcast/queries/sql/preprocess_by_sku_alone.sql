SELECT row_id,
    if(daydate > DATE '2024-11-25', 'holdout', 'train') AS split,
    storeid, itemsku, daydate, boh AS dailyboh,
    (daydate BETWEEN DATE '2024-11-28' AND DATE '2024-11-30')::INTEGER AS is_holiday,
    min(daydate) FILTER (is_zero) OVER (PARTITION BY itemsku) AS oos_date,
    CASE WHEN daydate <= oos_date THEN (oos_date - daydate)::INTEGER END AS days_to_oos,
    avg(boh) OVER last_3 AS boh_mean_3,
    coalesce(stddev_samp(boh) OVER last_3, 0) AS boh_std_3,
    avg(boh) OVER last_7 AS boh_mean_7,
    coalesce(stddev_samp(boh) OVER last_7, 0) AS boh_std_7
FROM stock
WINDOW last_3 AS (PARTITION BY itemsku ORDER BY daydate, row_id ROWS 2 PRECEDING),
    last_7 AS (PARTITION BY itemsku ORDER BY daydate, row_id ROWS 6 PRECEDING)
QUALIFY split = 'holdout' OR days_to_oos IS NOT NULL
